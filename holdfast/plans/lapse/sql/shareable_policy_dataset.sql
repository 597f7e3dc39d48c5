SELECT
    snapshot_id, event_id, party_id, month, policy_age,
    prior_3_status AS current_status,
    cur_status AS future_status,
    (cur_status IN ('lapse', 'surrender'))::INTEGER AS target,
    (prior_3_status IN ('lapse', 'surrender'))::INTEGER AS current_lapse,
    prev_surrender, prev_reinstate, base_face_amt, subj_aum_amt
FROM shareable_rows
