-- The distinct exact deciles of the score: per product group, and overall under a null group.
WITH sorted AS (
    SELECT prod_grp, list(prior_prob ORDER BY prior_prob) AS scores, count(*) - 1 AS steps
    FROM lapse_cases
    WHERE prior_prob IS NOT NULL
    GROUP BY ROLLUP (prod_grp)
    HAVING prod_grp IS NOT NULL OR grouping(prod_grp) = 1
), placed AS (
    SELECT
        prod_grp, scores[steps * k // 10 + 1] AS below, scores[(steps * k + 9) // 10 + 1] AS above,
        below + (above - below) * (steps * k % 10 / 10) AS edge
    FROM (SELECT *, unnest(range(11)) AS k FROM sorted)
)
SELECT prod_grp, list(DISTINCT edge ORDER BY edge) AS edges FROM placed GROUP BY prod_grp
