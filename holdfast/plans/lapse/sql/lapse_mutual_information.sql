WITH binned AS (
    SELECT
        feature, target, count(*) OVER (PARTITION BY feature) AS total,
        10 * (rank() OVER (PARTITION BY feature ORDER BY coalesce(value, 0)) - 1) // total AS bin
    FROM (SELECT target, COLUMNS('^(attained|issue)_age|_amt$|^mpt_|_loan_|_prem_|^trgt')::DOUBLE FROM lapse_cases)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
), shares AS (
    SELECT
        *, sum(p) OVER (PARTITION BY feature, bin) AS p_bin, sum(p) OVER (PARTITION BY feature, target) AS p_target
    FROM (SELECT feature, bin, target, count(*) / max(total) AS p FROM binned GROUP BY feature, bin, target)
)
SELECT feature, count(DISTINCT bin) AS bins, sum(p * ln(p / (p_bin * p_target))) AS mutual_info
FROM shares
GROUP BY feature
