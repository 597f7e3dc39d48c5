SELECT
    dimension, segment, sum(net) AS total_value, sum(net * target) AS lapsed_value,
    lapsed_value / nullif(total_value, 0) AS monthly_ratio,
    100 * (1 - pow(1 - monthly_ratio, 12)) AS annual_ratio
FROM cases_by_dimension
WHERE net IS NOT NULL
GROUP BY dimension, segment
