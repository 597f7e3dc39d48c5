SELECT
    snapshot_id,
    net,
    mpt_3 - tot_loan_prncpl AS net_mpt3,
    mpt_4 - tot_loan_prncpl AS net_mpt4,
    net / nullif(base_face_amt, 0) AS net_per_face,
    net_mpt3 / nullif(base_face_amt, 0) AS mpt3_per_face,
    net_mpt4 / nullif(base_face_amt, 0) AS mpt4_per_face,
    modal_prem_bld + unpd_loan_int_due AS billed_payment,
    modal_prem_sch + unpd_loan_int_due AS scheduled_payment,
    net - billed_payment AS net_less_billed,
    net - scheduled_payment AS net_less_scheduled,
    mpt_tot_act_val - accum_actual_prem_paid AS cash_less_paid,
    mpt_10 + mpt_600 + mpt_620 + mpt_1600 + mpt_20881 AS other_funds,
    rdr1_face_amt + rdr2_face_amt + rdr3_face_amt AS rider_amt,
    if(rider_amt > 0, 1, 0) AS rider_flag,
    rtain_amt - trgt_7_pay AS retained_less_target,
    policy_age,
    policy_age / 12 * trgt_7_pay AS years_target,
    policy_age / 12 * policy_age AS age_squared,
    policy_age / 12 * net AS years_cash,
    attained_age * net AS holder_cash,
    issue_age * net AS issue_cash,
    holder_cash - issue_cash AS holder_less_issue,
    years_cash - issue_cash AS years_less_issue
FROM distinct_snapshots
