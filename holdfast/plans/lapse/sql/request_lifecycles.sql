-- One row per policy and category over all history.
SELECT
    policy_nbr,
    replace(sr_type_catg, ' ', '') AS sr_category,
    min(sr_create_dt) AS create_dt,
    max(sr_close_dt) AS close_dt,
    (close_dt IS NOT NULL)::INTEGER AS closed,
    (close_dt - create_dt)::INTEGER AS time_to_close,
    coalesce(bool_or(sub_type = 'Complaint'), false) AS is_complaint
FROM stripped_notes
WHERE policy_nbr IS NOT NULL AND sr_category IS NOT NULL
GROUP BY policy_nbr, sr_category
