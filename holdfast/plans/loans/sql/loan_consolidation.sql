SELECT
    account_id, loan_number, data_source, line_no, amount_due, last_payment_date, credit_score, annual_income,
    property_type, agency, collection_success
FROM consolidated_loans
