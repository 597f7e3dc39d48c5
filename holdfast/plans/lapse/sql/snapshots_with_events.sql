-- The event panel with all its columns.
SELECT
    s.*, e.event_id, e.evnt_desc,
    coalesce(e.evnt_desc LIKE '%Lapse%', false)::INTEGER AS lapse_ind,
    coalesce(e.evnt_desc LIKE '%Surrender%', false)::INTEGER AS surrender_ind,
    coalesce(e.evnt_desc LIKE '%True Reinstatement%', false)::INTEGER AS reinstate_ind
FROM distinct_snapshots s
LEFT JOIN (SELECT DISTINCT * FROM policy_events) e
    ON e.agmt_pkge_id = s.agmt_pkge_id
    AND date_trunc('month', e.prcs_dt) = date_trunc('month', s.val_dt) + INTERVAL 3 MONTH
WHERE s.val_dt IS NOT NULL
