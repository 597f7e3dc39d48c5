-- The curated panel with the columns that later statements use.
SELECT
    s.*, p.party_id, p.household_id, p.subj_aum_amt, p.wc_tot_asset_amt,
    r.sr_category, r.num_sr_catg, r.max_sr_time
FROM snapshots_with_events s
LEFT JOIN persons_with_households p ON p.agmt_pkge_id = s.agmt_pkge_id AND p.month = s.month
LEFT JOIN longest_requests r ON r.policy_nbr = s.policy_id AND r.month = s.month
