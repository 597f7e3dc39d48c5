WITH rates AS (
    SELECT date_trunc('month', val_dt)::DATE AS macro_date, 100 * (1 - pow(1 - avg(target), 12)) AS rate
    FROM lapse_cases
    GROUP BY ALL
), paired AS (
    SELECT indicator, rate, if(rate IS NULL, NULL, reading * if(ends_with(indicator, '_per'), 100, 1)) AS value
    FROM macro_months UNPIVOT INCLUDE NULLS (reading FOR indicator IN (COLUMNS(* EXCLUDE (macro_date))))
    LEFT JOIN rates USING (macro_date)
)
SELECT indicator, count(value) AS months, avg(value) AS mean_value, nullif(corr(value, rate), 'NaN') AS correlation
FROM paired
GROUP BY indicator
