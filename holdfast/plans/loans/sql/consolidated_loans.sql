-- One row per loan, with all its columns.
SELECT *
FROM standardized_loans
QUALIFY row_number() OVER (PARTITION BY account_id, loan_number ORDER BY data_source, line_no) = 1
