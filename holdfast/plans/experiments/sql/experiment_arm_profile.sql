WITH subjects AS (
    SELECT DISTINCT * FROM experiment_subjects WHERE test_group IN ('treatment', 'control')
), numbers AS (
    SELECT
        experiment_id,
        test_group,
        unnest([
            'age', 'credit_score', 'loan_amount', 'annual_income', 'amount_collected', 'contact_count',
            'collection_success'
        ]) AS variable,
        nullif(unnest([
            age, credit_score, loan_amount, annual_income, amount_collected, contact_count,
            if(collection_success IN (0, 1), collection_success, NULL)
        ]), 'NaN') AS x
    FROM subjects
), arms AS (
    SELECT unnest(['treatment', 'control']) AS arm
)
SELECT
    experiment_id,
    arm AS test_group,
    variable,
    NULL::VARCHAR AS level,
    count(x) FILTER (numbers.test_group = arm) AS n,
    avg(x) FILTER (numbers.test_group = arm) AS mean,
    stddev_samp(x) FILTER (numbers.test_group = arm) AS std,
    if(variable = 'collection_success', count(*) FILTER (numbers.test_group = arm AND x = 1), NULL) AS successes
FROM numbers, arms
GROUP BY experiment_id, arm, variable
UNION ALL
SELECT experiment_id, arm, 'state', state, count(*) FILTER (test_group = arm), NULL, NULL, NULL
FROM subjects, arms
WHERE state IS NOT NULL
GROUP BY experiment_id, arm, state
