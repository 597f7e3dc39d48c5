-- Dated snapshots, and whether a lapse or surrender follows in the third month after.
SELECT s.*, (losses.known_at IS NOT NULL)::INTEGER AS target, losses.known_at
FROM distinct_snapshots s
LEFT JOIN (
    SELECT agmt_pkge_id, date_trunc('month', prcs_dt) AS event_month, min(loaded_at) AS known_at
    FROM policy_events
    WHERE evnt_desc LIKE '%Lapse%' OR evnt_desc LIKE '%Surrender%'
    GROUP BY ALL
) losses
    ON losses.agmt_pkge_id = s.agmt_pkge_id
    AND losses.event_month = date_trunc('month', s.val_dt) + INTERVAL 3 MONTH
WHERE s.val_dt IS NOT NULL
