WITH points AS (
    SELECT
        prior_prob AS threshold,
        sum(sum(target)) OVER (ORDER BY prior_prob DESC)::BIGINT AS tp,
        sum(sum(1 - target)) OVER (ORDER BY prior_prob DESC)::BIGINT AS fp,
        tp / nullif(sum(sum(target)) OVER (), 0) AS recall,
        fp / nullif(sum(sum(1 - target)) OVER (), 0) AS fpr,
        tp / (tp + fp) AS "precision"
    FROM lapse_cases
    WHERE prior_prob IS NOT NULL
    GROUP BY prior_prob
), trapezoids AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER curve) * (recall + lag(recall, 1, 0) OVER curve) / 2 AS area
    FROM points
    WINDOW curve AS (ORDER BY threshold DESC)
)
SELECT *, (SELECT sum(area) FROM trapezoids) AS roc_auc FROM points
