-- The longest lifecycles that each policy began in each month.
SELECT
    *,
    strftime(create_dt, '%Y-%m') AS month,
    count(*) OVER begun AS num_sr_catg,
    max(time_to_close) OVER begun AS max_sr_time
FROM request_lifecycles
WHERE create_dt IS NOT NULL
WINDOW begun AS (PARTITION BY policy_nbr, date_trunc('month', create_dt))
QUALIFY time_to_close = max_sr_time OR max_sr_time IS NULL
