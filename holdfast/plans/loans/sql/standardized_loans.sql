-- Both feeds under the standard names and types, with every row.
SELECT
    * EXCLUDE (amount_due, credit_score, annual_income, last_payment_date),
    CASE WHEN regexp_full_match(COLUMNS('amount_due|credit_score|annual_income'), ' *[+-]?\d+(\.\d+)? *')
        THEN COLUMNS('amount_due|credit_score|annual_income')::DOUBLE
    END,
    CASE WHEN regexp_full_match(last_payment_date, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
        AND trim(last_payment_date) >= '0001'
        THEN try_strptime(trim(last_payment_date), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
    END AS last_payment_date
FROM (
    SELECT 'system_a' AS data_source, * RENAME (
        acc_id AS account_id, loan_num AS loan_number, amt_due AS amount_due, last_pay AS last_payment_date
    )
    FROM loans_a
    UNION ALL BY NAME
    SELECT 'system_b' AS data_source, * RENAME (
        account AS account_id, loan AS loan_number, balance AS amount_due, payment_date AS last_payment_date
    )
    FROM loans_b
)
