-- Each snapshot once, with its month, net value and age in months.
SELECT DISTINCT
    *,
    strftime(val_dt, '%Y-%m') AS month,
    mpt_tot_act_val - tot_loan_prncpl AS net,
    round((val_dt - issue_dt) / 30.436875)::INTEGER AS policy_age
FROM policy_snapshots
