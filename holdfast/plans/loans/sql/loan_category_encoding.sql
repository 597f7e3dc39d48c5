WITH cells AS (
    SELECT account_id, loan_number, column_name, value
    FROM consolidated_loans
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (state, loan_type, property_type, employment_status))
), counted AS (
    SELECT
        *, count(DISTINCT value) OVER (PARTITION BY column_name) > 10 AS wide,
        nullif(count(value) OVER (PARTITION BY column_name, value), 0) AS times
    FROM cells
), folded AS (
    SELECT *, CASE
        WHEN NOT wide THEN coalesce(value, 'nan')
        WHEN dense_rank() OVER (PARTITION BY column_name ORDER BY times DESC NULLS LAST, value) <= 10 THEN value
        ELSE 'Other'
    END AS grouped
    FROM counted
)
SELECT
    account_id, loan_number, column_name, value, if(wide, times, NULL) AS frequency, grouped,
    (dense_rank() OVER (PARTITION BY column_name ORDER BY grouped) - 1)::INTEGER AS code
FROM folded
