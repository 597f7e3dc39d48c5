WITH placed AS (
    SELECT target, prem_mode, CASE
        WHEN issue_dt IS NULL THEN 'missing'
        WHEN year(issue_dt) <= 1992 THEN '< 1992'
        WHEN year(issue_dt) <= 2000 THEN '1992-2000'
        WHEN year(issue_dt) <= 2010 THEN '2001-2010'
        ELSE '2011 to 2022'
    END AS issue_cohort
    FROM lapse_cases
    WHERE prem_mode IS NOT NULL
)
SELECT target, issue_cohort, prem_mode, coalesce(times, 0) AS n, round_even(10000 * n / total, 0) / 100 AS "percent"
FROM (SELECT target, issue_cohort, count(*) AS total FROM placed GROUP BY ALL)
JOIN (SELECT DISTINCT target, prem_mode FROM placed) USING (target)
LEFT JOIN (SELECT *, count(*) AS times FROM placed GROUP BY ALL) USING (target, issue_cohort, prem_mode)
