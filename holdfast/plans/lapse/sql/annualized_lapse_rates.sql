SELECT
    dimension, segment, count(*) AS cases, sum(target)::BIGINT AS lapses, avg(target) AS monthly_rate,
    100 * (1 - pow(1 - monthly_rate, 12)) AS annual_rate
FROM cases_by_dimension
GROUP BY dimension, segment
