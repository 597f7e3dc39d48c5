SELECT
    strftime(prcs_dt, '%Y-%m') AS month,
    count(*) AS n_events,
    count(agmt_pkge_id) AS with_agreement,
    count(*) FILTER (evnt_desc LIKE '%Lapse%') AS lapses,
    count(*) FILTER (evnt_desc LIKE '%Surrender%') AS surrenders,
    count(*) FILTER (evnt_desc LIKE '%True Reinstatement%') AS reinstatements
FROM (SELECT DISTINCT * FROM policy_events)
WHERE prcs_dt IS NOT NULL
GROUP BY ALL
