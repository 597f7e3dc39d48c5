WITH first_owners AS (
    SELECT agmt_pkge_id, strftime(as_of_hist_dt, '%Y-%m') AS month, rtl_dstrb_orphn_cd
    FROM policy_persons
    QUALIFY row_number() OVER (PARTITION BY agmt_pkge_id, month ORDER BY party_id) = 1
), labelled AS (
    SELECT
        *,
        ['0-5yr', '5yr-10yr', '10yr-15yr', '15yr-20yr', '20yr-25yr', '25+yr'][
            1 + len([edge FOR edge IN [5, 10, 15, 20, 25] IF edge < policy_age / 12])
        ] AS tenure,
        [
            '$0k-10k', '$10k-25k', '$25k-50k', '$50k-100k', '$100k-250k', '$250k-500k', '$500k-750k', '$750k-1M',
            '$1M-3M', '$3M-5M', '>$5M'
        ][1 + len([edge FOR edge IN [10, 25, 50, 100, 250, 500, 750, 1000, 3000, 5000] IF 1000 * edge < net])] AS cash
    FROM cases_in_deciles
    WHERE target = 1
)
SELECT
    snapshot_id, policy_id, val_dt,
    row_number() OVER (PARTITION BY val_dt ORDER BY prior_prob DESC NULLS LAST, snapshot_id) AS rank,
    100 * prior_prob AS prob_pct,
    decile,
    if(policy_age >= 0, tenure, 'missing') || ' , ' || if(net >= 0, cash, 'missing') AS campaign_profile,
    CASE rtl_dstrb_orphn_cd WHEN 0 THEN 'none' WHEN 1 THEN 'agent' WHEN 2 THEN 'orphan' END AS agent_status
FROM labelled
LEFT JOIN first_owners USING (agmt_pkge_id, month)
