WITH ranges AS (
    SELECT
        target, count(net) AS total, if(min(net) = max(net), 0.5, 0) AS padding,
        min(net) - padding AS low, max(net) + padding AS high, (high - low) / 50 AS width
    FROM lapse_cases
    GROUP BY target
    HAVING total > 0
), filled AS (
    SELECT target, least(floor((net - low) / (high - low) * 50), 49) AS bin, count(*) AS times
    FROM lapse_cases JOIN ranges USING (target)
    WHERE net IS NOT NULL
    GROUP BY ALL
)
SELECT
    target, bin::INTEGER AS bin, low + bin * width AS lower_edge, lower_edge + width AS upper_edge,
    coalesce(times, 0) AS n, n / (total * width) AS density
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges)
LEFT JOIN filled USING (target, bin)
