SELECT
    snapshot_id, event_id, party_id, sr_category, policy_id, month, lapse_ind, surrender_ind, reinstate_ind,
    household_id, subj_aum_amt, wc_tot_asset_amt, num_sr_catg, max_sr_time
FROM curated_rows
