SELECT
    snapshot_id, event_id, policy_id, month, cur_status,
    lag(cur_status, 1, 'current') OVER history AS prior_1_status,
    lag(cur_status, 2, 'current') OVER history AS prior_2_status,
    prior_3_status,
    lag(lapse_ind, 1, 0) OVER history AS lapse_lag1,
    lag(lapse_ind, 2, 0) OVER history AS lapse_lag2,
    lag(lapse_ind, 3, 0) OVER history AS lapse_lag3,
    lag(surrender_ind, 1, 0) OVER history AS surrender_lag1,
    lag(surrender_ind, 2, 0) OVER history AS surrender_lag2,
    lag(surrender_ind, 3, 0) OVER history AS surrender_lag3,
    lag(reinstate_ind, 1, 0) OVER history AS reinstate_lag1,
    lag(reinstate_ind, 2, 0) OVER history AS reinstate_lag2,
    lag(reinstate_ind, 3, 0) OVER history AS reinstate_lag3
FROM status_history_rows
WINDOW history AS (PARTITION BY policy_id ORDER BY place)
