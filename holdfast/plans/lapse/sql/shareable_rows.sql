-- The eligible rows of the status history with their owners, before sensitive columns are dropped.
SELECT h.*, p.party_id, p.subj_aum_amt, p.gndr_cd
FROM (
    SELECT
        * REPLACE (printf('%d-%02d', val_year, val_month) AS month),
        lag(surrender_ind) OVER history AS prev_surrender,
        lag(reinstate_ind) OVER history AS prev_reinstate
    FROM status_history_rows
    WINDOW history AS (PARTITION BY policy_id ORDER BY place)
) h
LEFT JOIN (SELECT DISTINCT * FROM policy_persons) p
    ON p.agmt_pkge_id = h.agmt_pkge_id AND strftime(p.as_of_hist_dt, '%Y-%m') = h.month
WHERE deceased_ind IS DISTINCT FROM 2 AND base_face_amt IS DISTINCT FROM 0 AND policy_age >= 0
