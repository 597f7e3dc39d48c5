WITH judged AS (
    SELECT target, (prior_prob > 0.5)::INTEGER AS said, unnest([0, 1]) AS class
    FROM lapse_cases
    WHERE prior_prob IS NOT NULL
), classes AS (
    SELECT
        class::VARCHAR AS label,
        count(*) FILTER (said = class AND target = class) AS tp,
        count(*) FILTER (said = class AND target <> class) AS fp,
        count(*) FILTER (said <> class AND target = class) AS fn,
        tp + fn AS support,
        tp / greatest(tp + fp, 1) AS "precision",
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        coalesce(avg((said = target)::INTEGER), 0) AS accuracy
    FROM (VALUES (0), (1)) both_classes (class) LEFT JOIN judged USING (class)
    GROUP BY class
)
SELECT * FROM classes
UNION ALL
SELECT 'macro', NULL, NULL, NULL, sum(support)::BIGINT, avg(COLUMNS('precision|recall|f1|accuracy')) FROM classes
UNION ALL
SELECT
    'weighted', NULL, NULL, NULL, sum(support)::BIGINT,
    sum(COLUMNS('precision|recall|f1|accuracy') * support) / greatest(sum(support), 1)
FROM classes
