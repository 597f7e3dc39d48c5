WITH seen AS (
    SELECT month, current_status, future_status, count(*) AS times
    FROM (SELECT unnest([month, 'all']) AS month, current_status, future_status FROM labelled_rows)
    GROUP BY ALL
)
SELECT
    month, current_status, future_status, coalesce(times, 0) AS n,
    round_even(10000 * n / total, 0) / 100 AS "percent"
FROM (SELECT month, current_status, sum(times) AS total FROM seen GROUP BY ALL)
JOIN (SELECT DISTINCT month, future_status FROM seen) USING (month)
LEFT JOIN seen USING (month, current_status, future_status)
