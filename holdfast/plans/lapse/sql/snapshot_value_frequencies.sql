SELECT
    column_name, value, count(*) AS n,
    round_even(10000 * n / (SELECT count(*) FROM policy_snapshots), 0) / 100 AS "percent"
FROM policy_snapshots
UNPIVOT INCLUDE NULLS (value FOR column_name IN (prem_mode, prod_grp, pln_id, place_abbrev, smoking_habit))
GROUP BY column_name, value
