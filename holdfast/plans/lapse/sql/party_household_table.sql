SELECT
    party_id, subject_id, household_id, agmt_pkge_id, as_of_hist_dt, month, prev_month,
    deceased_ind, subj_aum_amt, incm_rng_cd, prim_occup_cd, wc_tot_asset_amt
FROM persons_with_households
