WITH months AS (
    SELECT *
    FROM (
        SELECT
            month, (month || '-01')::DATE AS macro_date, count(*) AS cases,
            100 * (1 - pow(1 - avg(target), 12)) AS annual_rate
        FROM lapse_cases
        GROUP BY month
    )
    LEFT JOIN macro_months USING (macro_date)
)
SELECT month, cases, annual_rate, indicator, reading * if(ends_with(indicator, '_per'), 100, 1) AS value
FROM months UNPIVOT INCLUDE NULLS (
    reading FOR indicator IN (COLUMNS(* EXCLUDE (month, macro_date, cases, annual_rate)))
)
