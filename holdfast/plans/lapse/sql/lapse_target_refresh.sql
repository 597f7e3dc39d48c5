SELECT snapshot_id, if(known_at < TIMESTAMP '2022-07-01', 1, 0) AS first_target, target, known_at
FROM lapse_cases
