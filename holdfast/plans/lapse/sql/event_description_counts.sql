SELECT
    evnt_desc, count(DISTINCT event_id) AS events, min(prcs_dt) AS first_seen, max(prcs_dt) AS last_seen,
    if(evnt_desc LIKE '%Lapse%', 1, 0) AS lapse_ind,
    if(evnt_desc LIKE '%Surrender%', 1, 0) AS surrender_ind,
    if(evnt_desc LIKE '%True Reinstatement%', 1, 0) AS reinstate_ind
FROM policy_events
GROUP BY evnt_desc
