SELECT
    source, series, step, (last_start + to_months(step))::DATE AS ds,
    level + step * slope + seasons[(origin + step) % 12 + 1] AS forecast, alpha, beta, gamma
FROM (
    SELECT source, series, max(t) AS origin, max(start) AS last_start, unnest(range(1, 25))::INTEGER AS step
    FROM monthly_points
    GROUP BY source, series
)
JOIN (SELECT source, series, candidate FROM forecast_backtest WHERE is_chosen) USING (source, series)
JOIN smoothing_states USING (source, series, origin, candidate)
