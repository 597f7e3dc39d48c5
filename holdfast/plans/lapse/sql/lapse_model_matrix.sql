SELECT
    snapshot_id,
    (dense_rank() OVER (ORDER BY coalesce(prem_mode, 'nan')) - 1)::INTEGER AS prem_mode_code,
    (dense_rank() OVER (ORDER BY coalesce(prod_grp, 'nan')) - 1)::INTEGER AS prod_grp_code,
    (dense_rank() OVER (ORDER BY coalesce(pln_id, 'nan')) - 1)::INTEGER AS pln_id_code,
    (dense_rank() OVER (ORDER BY coalesce(place_abbrev, 'nan')) - 1)::INTEGER AS place_abbrev_code,
    (dense_rank() OVER (ORDER BY coalesce(smoking_habit, 'nan')) - 1)::INTEGER AS smoking_habit_code,
    (COLUMNS('_scaled') - min(COLUMNS('_scaled')) OVER ())
        / nullif(max(COLUMNS('_scaled')) OVER () - min(COLUMNS('_scaled')) OVER (), 0)
FROM (
    SELECT *, COLUMNS('base_face_amt|mpt_tot_act_val|accum_actual_prem_paid|trgt_7_pay') AS "\0_scaled"
    FROM distinct_snapshots
)
