WITH walked AS (
    SELECT
        *,
        accum_actual_prem_paid - lag(accum_actual_prem_paid, 3) OVER history AS paid_change,
        lag(modal_prem_bld, 3) OVER history AS billed_then,
        list(prior_3_status) OVER (history ROWS BETWEEN 2 PRECEDING AND greatest(3 - place, 0) FOLLOWING) AS recent
    FROM status_history_rows
    WINDOW history AS (PARTITION BY policy_id ORDER BY place)
)
SELECT
    snapshot_id, event_id, paid_change,
    modal_prem_bld - billed_then AS billed_change,
    paid_change - modal_prem_bld AS gap_now,
    paid_change - billed_then AS gap_then,
    paid_change - billed_change AS gap_change,
    if(len(recent) = 3, len([s FOR s IN recent IF s = 'current']), NULL) AS num_current_3m,
    if(len(recent) = 3, len([s FOR s IN recent IF s = 'lapse']), NULL) AS num_lapse_3m,
    if(len(recent) = 3, len([s FOR s IN recent IF s = 'reinstated']), NULL) AS num_reinstate_3m
FROM walked
