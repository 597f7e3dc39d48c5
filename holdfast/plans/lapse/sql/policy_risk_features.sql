-- Division by zero gives infinity or NaN here, as in IEEE arithmetic.
WITH walked AS (
    SELECT
        *,
        policy_age / 12 AS years,
        row_number() OVER history AS step,
        last_value(net IGNORE NULLS) OVER history AS known_net,
        prior_3_status IS DISTINCT FROM lag(prior_3_status) OVER history AS starts_run
    FROM shareable_rows
    WINDOW history AS (PARTITION BY policy_id ORDER BY month NULLS FIRST, snapshot_id, event_id, party_id)
), measured AS (
    SELECT
        *,
        net / base_face_amt AS funded,
        if(modal_prem_bld > 0, net / modal_prem_bld, NULL) AS cover,
        nullif((modal_prem_bld + unpd_loan_int_due) / subj_aum_amt, 'NaN') AS burden,
        CASE prem_mode WHEN 'A' THEN 1 WHEN 'S' THEN 2 WHEN 'M' THEN 4 ELSE 3 END AS mode_risk,
        stddev_samp(modal_prem_bld) OVER policy / (avg(modal_prem_bld) OVER policy + 1e-6) AS stability,
        known_net / lag(known_net) OVER (policy ORDER BY step) - 1 AS trend,
        count(*) FILTER (starts_run) OVER policy AS status_changes
    FROM walked
    WINDOW policy AS (PARTITION BY policy_id)
)
SELECT
    snapshot_id, event_id, party_id,
    funded AS cash_value_ratio,
    cover AS cash_premium_ratio,
    if(isfinite(burden), burden, NULL) AS payment_burden,
    mode_risk,
    stability AS payment_stability,
    if(isfinite(trend), trend, NULL) AS cash_value_trend,
    status_changes,
    if(cover < 1, 2, 0) + if(burden > 0.1, 1, 0) + if(funded < 0.1, 1, 0) AS financial_stress,
    if(years < 2, 2, 0) + if(years > 20, 1, 0) AS maturity_risk,
    if(mode_risk > 3, 1, 0) + if(stability > 0.5, 1, 0) AS premium_risk,
    attained_age * funded AS age_cash,
    years * payment_burden AS years_burden,
    if(base_face_amt > -1, ln(1 + base_face_amt), NULL) * attained_age AS face_age
FROM measured
