SELECT
    snapshot_id, event_id, agmt_pkge_id, policy_id, month, evnt_desc,
    lapse_ind, surrender_ind, reinstate_ind, mpt_tot_act_val
FROM snapshots_with_events
