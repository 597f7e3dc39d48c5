WITH cells AS (
    SELECT
        feature, collection_success AS class, value,
        median(value) OVER (PARTITION BY feature) AS median, coalesce(value, median) AS x
    FROM consolidated_loans UNPIVOT INCLUDE NULLS (value FOR feature IN (
        amount_due, credit_score, annual_income, loan_amount, debt_to_income, current_balance, original_balance,
        payment_amount, monthly_payment, monthly_income, payment_count_3m, payment_count_6m, days_delinquent,
        unemployment_rate, housing_price_index
    ))
    WHERE collection_success IS NOT NULL
), scored AS (
    SELECT
        feature, max(median) AS median, count(*) - count(value) AS filled,
        if(count(DISTINCT class) = 2 AND count(DISTINCT (class, x)) > 2,
            sum(pow(class_mean - mean, 2)) / (sum(pow(x - class_mean, 2)) / (count(*) - 2)), NULL) AS f_score
    FROM (
        SELECT *, avg(x) OVER (PARTITION BY feature) AS mean, avg(x) OVER (PARTITION BY feature, class) AS class_mean
        FROM cells
    )
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature)::INTEGER AS rank, rank <= 10 AS selected
FROM scored
