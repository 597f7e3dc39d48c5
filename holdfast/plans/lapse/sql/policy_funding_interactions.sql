SELECT
    snapshot_id, party_id,
    policy_age / 12 * net / nullif(base_face_amt, 0) AS years_funded,
    attained_age * net / nullif(base_face_amt, 0) AS holder_funded,
    issue_age * net / nullif(base_face_amt, 0) AS issue_funded,
    holder_funded - issue_funded AS holder_less_issue_funded,
    policy_age / 12 * (subj_aum_amt - net) AS years_outside_assets
FROM distinct_snapshots
LEFT JOIN persons_with_households USING (agmt_pkge_id, month)
WHERE val_dt IS NOT NULL
