WITH scored AS (
    SELECT
        strftime(val_dt, '%Y-%m') AS month, prior_prob, target, bin,
        bin = max(bin) OVER () AS is_top,
        rank() OVER (PARTITION BY month ORDER BY prior_prob) + (count(*) OVER (PARTITION BY month, prior_prob) - 1) / 2
            AS mean_rank
    FROM cases_in_deciles
    WHERE prior_prob IS NOT NULL
), shares AS (
    SELECT month, greatest(avg((scored.bin = bins.bin)::INTEGER), 0.0001) AS p, greatest(share, 0.0001) AS q
    FROM scored, (SELECT bin, count(*) / sum(count(*)) OVER () AS share FROM scored GROUP BY bin) bins
    GROUP BY month, bins.bin, share
)
SELECT
    month,
    count(*) AS cases,
    sum(target)::BIGINT AS lapses,
    avg(prior_prob) AS mean_score,
    (sum(mean_rank * target) - lapses * (lapses + 1) / 2) / nullif(lapses * (cases - lapses), 0) AS roc_auc,
    count(*) FILTER (is_top) AS top_cases,
    count(*) FILTER (is_top AND target = 1) / nullif(lapses, 0) AS top_capture,
    avg(target) FILTER (is_top) / nullif(avg(target), 0) AS top_lift,
    any_value(stability) AS drift
FROM scored
JOIN (SELECT month, sum((p - q) * ln(p / q)) AS stability FROM shares GROUP BY month) USING (month)
GROUP BY month
