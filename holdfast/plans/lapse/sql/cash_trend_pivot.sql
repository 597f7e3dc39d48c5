SELECT
    year(issue_dt)::INTEGER AS issue_year,
    median(cushion) FILTER (target = 0) AS median_staying,
    median(cushion) FILTER (target = 1) AS median_lapsing,
    avg(cushion) FILTER (target = 0) AS mean_staying,
    avg(cushion) FILTER (target = 1) AS mean_lapsing
FROM (SELECT *, net - (modal_prem_bld + unpd_loan_int_due) AS cushion FROM lapse_cases)
WHERE policy_age <= 400 AND cushion IS NOT NULL
GROUP BY ALL
