SELECT
    snapshot_id, event_id, party_id, sr_category, policy_id, month, current_status, future_status, target,
    (current_status IN ('lapse', 'surrender'))::INTEGER AS current_lapse
FROM labelled_rows
