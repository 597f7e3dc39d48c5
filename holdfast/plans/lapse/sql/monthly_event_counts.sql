SELECT
    month,
    count(DISTINCT snapshot_id) AS snapshots,
    count(DISTINCT snapshot_id) FILTER (lapse_ind = 1) AS lapsing,
    count(DISTINCT snapshot_id) FILTER (surrender_ind = 1) AS surrendering,
    count(DISTINCT snapshot_id) FILTER (reinstate_ind = 1) AS reinstating,
    any_value(delivered) AS delivered_rows,
    delivered_rows - snapshots AS copies
FROM snapshots_with_events
JOIN (SELECT strftime(val_dt, '%Y-%m') AS month, count(*) AS delivered FROM policy_snapshots GROUP BY ALL) USING (month)
GROUP BY month
