SELECT
    experiment_id, assigned_at::DATE AS day, test_group,
    count(*) AS subjects,
    count(*) FILTER (collection_success IN (0, 1)) AS outcomes,
    count(*) FILTER (collection_success = 1) AS successes,
    successes / nullif(outcomes, 0) AS success_rate
FROM (SELECT DISTINCT * FROM experiment_subjects)
WHERE test_group IN ('treatment', 'control') AND assigned_at IS NOT NULL
GROUP BY experiment_id, day, test_group
