SELECT row_number() OVER (ORDER BY complaints DESC, sr_category)::INTEGER AS rank, *
FROM (
    SELECT
        sr_category,
        count(*) AS all_rows,
        count(*) FILTER (is_complaint) AS complaints,
        count(*) FILTER (is_complaint AND closed = 0) AS open_cases,
        count(*) FILTER (is_complaint AND closed = 1) AS closed_cases,
        round_even(10000 * complaints / all_rows, 0) / 100 AS "percent",
        avg(max_sr_time) FILTER (is_complaint AND closed = 1) AS mean_days
    FROM longest_requests
    GROUP BY sr_category
)
QUALIFY rank <= 10
