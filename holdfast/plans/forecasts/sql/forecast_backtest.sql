WITH targets AS (
    SELECT o.source, o.series, o.t AS origin, o.scale, p.t AS ahead, p.y AS actual
    FROM (
        SELECT *, min(t) OVER whole AS first_t, max(abs(y)) OVER whole AS scale
        FROM monthly_points WINDOW whole AS (PARTITION BY source, series)
    ) o
    LEFT JOIN monthly_points p
        ON p.source = o.source AND p.series = o.series AND p.t - o.t BETWEEN 1 AND 3 AND o.t >= o.first_t + 12
), yardsticks AS (
    SELECT
        source, series, origin, scale, ahead, actual,
        avg(y) + regr_slope(y, t) * (ahead - avg(t)) AS trend,
        coalesce(arg_max(y, t) FILTER (t % 12 = ahead % 12), arg_max(y, t)) AS seasonal
    FROM targets JOIN monthly_points USING (source, series)
    WHERE t <= origin
    GROUP BY source, series, origin, scale, ahead, actual
), measured AS (
    SELECT source, series, candidate, method, alpha, beta, gamma, count(error) AS points, avg(abs(error)) AS mae, scale
    FROM (
        SELECT
            source, series, scale, candidate, 'smoothing' AS method, alpha, beta, gamma,
            actual - level - (ahead - origin) * slope - seasons[ahead % 12 + 1] AS error
        FROM targets JOIN smoothing_states USING (source, series, origin)
        UNION ALL SELECT source, series, scale, 13, 'trend', NULL, NULL, NULL, actual - trend FROM yardsticks
        UNION ALL SELECT source, series, scale, 14, 'seasonal', NULL, NULL, NULL, actual - seasonal FROM yardsticks
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (scale, is_best),
    candidate = coalesce(min(candidate) FILTER (is_best) OVER (PARTITION BY source, series), 1) AS is_chosen
FROM (
    SELECT *, abs(mae - min(mae) FILTER (candidate <= 12) OVER (PARTITION BY source, series)) <= 1e-9 * scale AS is_best
    FROM measured
)
