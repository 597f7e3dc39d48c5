SELECT
    account_id, loan_number,
    (
        if(unemployment_rate > 7, 0.4, 0) + if(housing_price_index < 80, 0.3, 0)
        + if(interest_rate_environment = 'high', 0.3, 0)
    )::DOUBLE AS economic_stress_score,
    loan_amount * annual_income AS loan_amount_x_annual_income,
    loan_amount / nullif(annual_income + 1e-6, 0) AS loan_amount_div_annual_income,
    credit_score * debt_to_income AS credit_score_x_debt_to_income,
    credit_score / nullif(debt_to_income + 1e-6, 0) AS credit_score_div_debt_to_income,
    (COLUMNS('_scaled') - avg(COLUMNS('_scaled')) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('_scaled')) OVER (), 0), 1)
FROM (
    SELECT
        *, loan_amount AS loan_amount_scaled, annual_income AS annual_income_scaled,
        credit_score AS credit_score_scaled, debt_to_income AS debt_to_income_scaled
    FROM consolidated_loans
)
