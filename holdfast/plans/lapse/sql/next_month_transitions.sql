WITH carried AS (
    SELECT policy_id, month, row_number() OVER history AS place, last_value(evnt_desc IGNORE NULLS) OVER history AS text
    FROM distinct_snapshots s
    LEFT JOIN (SELECT DISTINCT * FROM policy_events) e
        ON e.agmt_pkge_id = s.agmt_pkge_id
        AND date_trunc('month', e.prcs_dt) = date_trunc('month', s.val_dt) + INTERVAL 1 MONTH
    WHERE val_dt IS NOT NULL
    WINDOW history AS (PARTITION BY policy_id ORDER BY month, snapshot_id, event_id)
), moves AS (
    SELECT
        month,
        CASE WHEN text LIKE '%Lapse%' THEN 'lapse' WHEN text LIKE '%Surrender%' THEN 'surrender' ELSE 'current' END
            AS to_status,
        lag(to_status, 1, 'current') OVER (PARTITION BY policy_id ORDER BY place) AS from_status
    FROM carried
)
SELECT month, from_status, to_status, coalesce(times, 0) AS n, round_even(10000 * n / total, 0) / 100 AS "percent"
FROM (SELECT month, from_status, count(*) AS total FROM moves GROUP BY ALL)
JOIN (SELECT DISTINCT month, to_status FROM moves) USING (month)
LEFT JOIN (SELECT *, count(*) AS times FROM moves GROUP BY ALL) USING (month, from_status, to_status)
