-- Every plan's and indicator's value in each observed month, with that month's running number.
SELECT *, 12 * year(start) + month(start) AS t
FROM (
    SELECT 'plan' AS source, pln_id AS series, date_trunc('month', val_dt)::DATE AS start, sum(mpt_tot_act_val) AS y
    FROM distinct_snapshots
    WHERE pln_id IS NOT NULL AND val_dt IS NOT NULL AND mpt_tot_act_val IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'macro', series, date_trunc('month', macro_date)::DATE, avg(y)
    FROM (SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_(chg|per)$')) FROM macro_months)
    UNPIVOT (y FOR series IN (COLUMNS(* EXCLUDE (macro_date))))
    GROUP BY ALL
)
