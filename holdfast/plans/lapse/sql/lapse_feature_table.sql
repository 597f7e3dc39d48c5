SELECT
    snapshot_id, event_id, party_id, sr_category, policy_id, month, target, policy_age, net, mom_net, mom_paid,
    num_policies_hh, mom_hh_policies, mode_change, num_current_3m, num_lapse_3m, num_reinstate_3m, num_sr_6m
FROM feature_rows
