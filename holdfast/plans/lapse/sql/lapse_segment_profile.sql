SELECT
    CASE
        WHEN attained_age IS NULL THEN 'missing'
        WHEN attained_age <= 20 THEN '1. <20'
        WHEN attained_age <= 30 THEN '2. (20,30]'
        WHEN attained_age <= 85 THEN printf('%d. (%d,%d]', fives - 4, 5 * fives - 5, 5 * fives)
        ELSE '14. >85'
    END AS age_bucket,
    target,
    count(*) AS cases,
    sum(target)::BIGINT AS lapses,
    if(target = 1, round_even(10000 * lapses / max(all_lapses), 0) / 100, NULL) AS lapse_share,
    avg(net) AS mean_net,
    avg(modal_prem_bld + unpd_loan_int_due) AS mean_payment,
    avg(accum_actual_prem_paid) AS mean_paid
FROM (SELECT *, ceil(attained_age / 5)::INTEGER AS fives, sum(target) OVER () AS all_lapses FROM lapse_cases)
GROUP BY age_bucket, target
