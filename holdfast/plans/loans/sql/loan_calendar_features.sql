SELECT
    account_id, loan_number, date_column,
    year(moment)::INTEGER AS year,
    month(moment)::INTEGER AS month,
    quarter(moment)::INTEGER AS quarter,
    (isodow(moment) - 1)::INTEGER AS day_of_week,
    day(moment)::INTEGER AS day_of_month,
    floor((epoch(TIMESTAMP '2024-01-01') - epoch(moment)) / 86400)::INTEGER AS days_since,
    if(isodow(moment) > 5, 1, 0) AS is_weekend,
    if(day(moment) > 25, 1, 0) AS is_month_end,
    if(month(moment) % 3 = 0, 1, 0) AS is_quarter_end
FROM consolidated_loans UNPIVOT INCLUDE NULLS (moment FOR date_column IN (last_payment_date, loan_origination_date))
