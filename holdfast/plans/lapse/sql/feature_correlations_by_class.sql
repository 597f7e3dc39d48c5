WITH cells AS (
    SELECT snapshot_id, target, feature, value
    FROM lapse_cases UNPIVOT INCLUDE NULLS (value FOR feature IN (
        attained_age, issue_age, base_face_amt, mpt_tot_act_val, tot_loan_prncpl, unpd_loan_int_due,
        modal_prem_bld, accum_actual_prem_paid, mpt_3, mpt_4, rdr3_face_amt, trgt_7_pay
    ))
)
SELECT
    target, a.feature AS x, b.feature AS y, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b USING (snapshot_id, target)
GROUP BY ALL
