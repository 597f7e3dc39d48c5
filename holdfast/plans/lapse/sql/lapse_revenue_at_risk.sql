WITH latest AS (
    SELECT
        month, prod_grp, target,
        (
            SELECT avg(earlier.target) FROM cases_in_deciles earlier
            WHERE earlier.decile = c.decile AND date_diff('month', earlier.val_dt, c.val_dt) >= 3
        ) AS chance,
        modal_prem_bld * CASE prem_mode WHEN 'A' THEN 1 WHEN 'S' THEN 2 WHEN 'Q' THEN 4 WHEN 'M' THEN 12 END AS premium,
        if(net < 0, 0, net) AS cash
    FROM cases_in_deciles c
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY policy_id, month)
)
SELECT
    month, prod_grp, count(*) AS policies, count(chance) AS rated,
    coalesce(sum(chance), 0) AS expected_lapses,
    coalesce(sum(chance * premium), 0) AS premium_at_risk,
    coalesce(sum(chance * cash), 0) AS cash_at_risk,
    coalesce(sum(target) FILTER (chance IS NOT NULL), 0)::BIGINT AS lapses,
    coalesce(sum(target * premium) FILTER (chance IS NOT NULL), 0) AS premium_lost,
    coalesce(sum(target * cash) FILTER (chance IS NOT NULL), 0) AS cash_lost
FROM latest
GROUP BY month, prod_grp
