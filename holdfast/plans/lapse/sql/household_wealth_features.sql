SELECT
    snapshot_id, party_id, net,
    wc_tot_asset_amt - net AS assets_less_net,
    subj_aum_amt - net AS aum_less_net,
    wc_asset_mix_stk_amt / nullif(wc_tot_asset_amt, 0) AS stock_mix,
    wc_asset_mix_bond_amt / nullif(wc_tot_asset_amt, 0) AS bond_mix,
    wc_asset_mix_anty_amt / nullif(wc_tot_asset_amt, 0) AS annuity_mix,
    wc_tot_asset_amt / nullif(subj_aum_amt, 0) AS assets_per_aum,
    if(wc_asset_mix_anty_amt > wc_asset_mix_bond_amt, 1, 0) AS annuity_over_bond
FROM distinct_snapshots
LEFT JOIN persons_with_households USING (agmt_pkge_id, month)
WHERE val_dt IS NOT NULL
