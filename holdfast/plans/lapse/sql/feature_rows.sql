-- The eligible labelled rows with their history features.
SELECT
    *,
    net - coalesce(lag(net) OVER history, net) AS mom_net,
    accum_actual_prem_paid - coalesce(lag(accum_actual_prem_paid) OVER history, accum_actual_prem_paid) AS mom_paid,
    num_policies_hh - coalesce(lag(num_policies_hh) OVER history, num_policies_hh) AS mom_hh_policies,
    (prem_mode IS DISTINCT FROM coalesce(lag(prem_mode) OVER history, prem_mode))::INTEGER AS mode_change,
    count(*) FILTER (current_status = 'current') OVER (history ROWS 2 PRECEDING) AS num_current_3m,
    count(*) FILTER (current_status = 'lapse') OVER (history ROWS 2 PRECEDING) AS num_lapse_3m,
    count(*) FILTER (current_status = 'reinstated') OVER (history ROWS 2 PRECEDING) AS num_reinstate_3m,
    sum(coalesce(num_sr_catg, 0)) OVER (history ROWS 5 PRECEDING)::BIGINT AS num_sr_6m
FROM (
    SELECT *, if(household_id <> 888888888, count(*) OVER (PARTITION BY household_id, val_dt), NULL) AS num_policies_hh
    FROM labelled_rows
)
WINDOW history AS (PARTITION BY policy_id ORDER BY place)
QUALIFY base_face_amt IS DISTINCT FROM 0 AND policy_age >= 0
