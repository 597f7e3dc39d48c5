-- The event panel with each row's own status, that of three rows earlier, and its place in its policy.
SELECT *, row_number() OVER history AS place, lag(cur_status, 3, 'current') OVER history AS prior_3_status
FROM (
    SELECT *, CASE 1
        WHEN lapse_ind THEN 'lapse' WHEN surrender_ind THEN 'surrender' WHEN reinstate_ind THEN 'reinstated'
        ELSE 'current'
    END AS cur_status
    FROM snapshots_with_events
)
WINDOW history AS (PARTITION BY policy_id ORDER BY month, snapshot_id, event_id)
