SELECT
    account_id, loan_number,
    if(payment_amount > -1, ln(1 + payment_amount), NULL) AS payment_log,
    if(payment_amount >= 0, sqrt(payment_amount), NULL) AS payment_sqrt,
    payment_count_3m / nullif(payment_count_6m + 1, 0) AS frequency_trend,
    ['current', 'mild', 'moderate', 'severe', 'critical'][
        len([edge FOR edge IN [0, 30, 60, 90, 120] IF edge < days_delinquent])
    ] AS severity,
    if(days_delinquent > 90, 1, 0) AS is_severe,
    current_balance / nullif(original_balance + 1, 0) AS balance_ratio,
    1 - balance_ratio AS paid_down_ratio,
    monthly_payment / nullif(monthly_income + 1, 0) AS payment_to_income
FROM consolidated_loans
