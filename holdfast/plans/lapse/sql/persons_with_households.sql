-- The party table with all its columns.
SELECT
    *,
    strftime(as_of_hist_dt, '%Y-%m') AS month,
    strftime(as_of_hist_dt - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
FROM (SELECT DISTINCT * FROM policy_persons)
LEFT JOIN (SELECT DISTINCT * FROM households) USING (household_id, as_of_hist_dt)
