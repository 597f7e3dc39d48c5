SELECT row_number() OVER (ORDER BY complaints DESC, sr_category)::INTEGER AS rank, *
FROM (
    SELECT
        sr_category,
        count(*) FILTER (is_complaint) AS complaints,
        avg(time_to_close) FILTER (is_complaint) AS complaint_days,
        count(*) FILTER (NOT is_complaint) AS other_requests,
        avg(time_to_close) FILTER (NOT is_complaint) AS other_days
    FROM request_lifecycles
    WHERE create_dt IS NOT NULL
    GROUP BY sr_category
)
WHERE complaints > 0
QUALIFY rank <= 20
