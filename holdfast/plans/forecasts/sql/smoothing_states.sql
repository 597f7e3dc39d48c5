-- The level, slope and seasons that each of the twelve settings has learned from a series by each observed month.
WITH RECURSIVE settings AS (
    SELECT row_number() OVER (ORDER BY alpha, beta, gamma)::INTEGER AS candidate, *
    FROM unnest([0.2, 0.5, 0.8]::DOUBLE[]) a(alpha), unnest([0.01, 0.1]::DOUBLE[]) b(beta),
        unnest([0.05, 0.2]::DOUBLE[]) c(gamma)
), known AS (
    SELECT
        o.source, o.series, o.t AS origin, min(p.t) AS first_t, arg_min(p.y, p.t) AS first_y,
        coalesce(avg(p.y - q.y) / 12, 0) AS first_slope, list({'t': p.t, 'y': p.y} ORDER BY p.t) AS points
    FROM monthly_points o
    JOIN monthly_points p ON p.source = o.source AND p.series = o.series AND p.t <= o.t
    LEFT JOIN monthly_points q ON q.source = p.source AND q.series = p.series AND q.t = p.t - 12
    GROUP BY ALL
), states AS (
    SELECT
        source, series, origin, settings.*, first_t - 1 AS t, first_y - first_slope AS level, first_slope AS slope,
        [
            coalesce([p.y - first_y - first_slope * (p.t - first_t) FOR p IN points IF p.t % 12 = m][1], 0)
            FOR m IN range(12)
        ] AS seasons
    FROM known, settings
    UNION ALL
    SELECT
        source, series, origin, candidate, alpha, beta, gamma, t + 1, level + slope + alpha * e, slope + beta * e,
        [seasons[m + 1] + if(m = (t + 1) % 12, gamma * e, 0) FOR m IN range(12)]
    FROM (
        SELECT s.*, coalesce(p.y - level - slope - seasons[p.t % 12 + 1], 0) AS e
        FROM states s
        LEFT JOIN monthly_points p ON p.source = s.source AND p.series = s.series AND p.t = s.t + 1
        WHERE s.t < origin
    )
)
SELECT * FROM states WHERE t = origin
