WITH series AS (
    SELECT
        pln_id, date_trunc('month', val_dt)::DATE AS start, 12 * year(start) + month(start) AS x,
        sum(mpt_tot_act_val) AS y
    FROM distinct_snapshots
    WHERE pln_id IS NOT NULL AND val_dt IS NOT NULL AND mpt_tot_act_val IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT pln_id, step::INTEGER AS step, (last_start + to_months(step::INTEGER))::DATE AS ds
    FROM (SELECT pln_id, max(start) AS last_start, unnest(range(1, 25)) AS step FROM series GROUP BY pln_id)
)
SELECT
    pln_id, step, ds,
    if(count(*) = 1, avg(y), avg(y) + regr_slope(y, x) * (12 * year(ds) + month(ds) - avg(x))) AS trend,
    coalesce(arg_max(y, x) FILTER (month(start) = month(ds)), arg_max(y, x)) AS seasonal
FROM steps JOIN series USING (pln_id)
GROUP BY pln_id, step, ds
