WITH lines AS (
    SELECT
        indicator, max(macro_date) AS last_start, arg_max(y, x) AS last_actual,
        if(count(*) = 1, 0, regr_slope(y, x)) AS slope, avg(y) + slope * (max(x) - avg(x)) AS level
    FROM (
        SELECT 12 * year(macro_date) + month(macro_date) AS x, COLUMNS(lambda c: NOT regexp_matches(c, '_(chg|per)$'))
        FROM macro_months
    ) UNPIVOT (y FOR indicator IN (COLUMNS(* EXCLUDE (x, macro_date))))
    GROUP BY indicator
)
SELECT
    indicator, quarter, (last_start + to_months(3 * quarter - 2))::DATE AS ds,
    level + slope * (3 * quarter - 2) AS forecast, last_actual,
    level + slope * 24 - last_actual AS change, if(change > 0, 'increase', 'decrease') AS direction
FROM (SELECT *, unnest(range(1, 9))::INTEGER AS quarter FROM lines)
