SELECT
    current_status, future_status, count(*) AS n,
    avg(COLUMNS(* EXCLUDE (current_status, future_status))) AS "mean_\0"
FROM (
    SELECT
        unnest([current_status, 'all']) AS current_status, future_status, attained_age, policy_age, base_face_amt,
        net, tot_loan_prncpl, mom_paid, mode_change, num_current_3m, num_lapse_3m, num_reinstate_3m
    FROM feature_rows
)
GROUP BY current_status, future_status
