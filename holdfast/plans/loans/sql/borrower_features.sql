SELECT
    account_id, loan_number, borrower_age,
    ['18-25', '26-35', '36-45', '46-55', '56-65', '65+'][
        len([edge FOR edge IN [0, 25, 35, 45, 55, 65, 100] IF edge < borrower_age])
    ] AS age_group,
    ['poor', 'fair', 'good', 'excellent', 'exceptional'][
        len([edge FOR edge IN [0, 580, 670, 740, 800, 850] IF edge < credit_score])
    ] AS credit_tier,
    if(annual_income > -1, ln(1 + annual_income), NULL) AS income_log,
    avg(place) OVER (PARTITION BY annual_income) / count(annual_income) OVER () AS income_percentile,
    if(annual_income > quantile_cont(annual_income, 0.8) OVER (), 1, 0) AS high_income,
    (credit_score - avg(credit_score) OVER ()) / nullif(stddev_samp(credit_score) OVER (), 0) AS credit_z,
    left(zip_code, 1) AS zip_region
FROM (
    SELECT
        *,
        (DATE '2024-01-01' - birth_date) / 365.25 AS borrower_age,
        if(annual_income IS NULL, NULL, row_number() OVER (ORDER BY annual_income NULLS LAST)) AS place
    FROM consolidated_loans
)
