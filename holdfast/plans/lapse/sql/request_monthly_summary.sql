WITH monthly AS (
    SELECT
        month,
        count(*) AS all_rows,
        count(*) FILTER (is_complaint) AS complaints,
        count(*) FILTER (is_complaint AND closed = 0) AS open_cases,
        count(*) FILTER (is_complaint AND closed = 1) AS closed_cases,
        avg(max_sr_time) FILTER (is_complaint AND closed = 1) AS mean_days
    FROM longest_requests
    GROUP BY month
)
SELECT * EXCLUDE (mean_days), round_even(10000 * complaints / all_rows, 0) / 100 AS "percent", mean_days
FROM (
    SELECT * FROM monthly
    UNION ALL
    SELECT 'total', sum(COLUMNS(* EXCLUDE (month, mean_days)))::BIGINT, avg(mean_days)
    FROM monthly
    HAVING count(*) > 0
)
