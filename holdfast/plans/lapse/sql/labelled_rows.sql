-- The curated panel up to each policy's surrender, with statuses and each row's place in its policy.
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY policy_id ORDER BY month, snapshot_id, event_id, party_id, sr_category
    ) AS place
    FROM curated_rows
), ahead AS (
    SELECT *, CASE
        WHEN sum(lapse_ind + reinstate_ind) OVER (PARTITION BY policy_id ORDER BY place) = 1 THEN 'lapse'
        WHEN lapse_ind = 1 THEN 'lapse'
        WHEN surrender_ind = 1 THEN 'surrender'
        WHEN reinstate_ind = 1 THEN 'reinstated'
        ELSE 'current'
    END AS future_status
    FROM placed
    QUALIFY place <= coalesce(min(place) FILTER (surrender_ind = 1) OVER (PARTITION BY policy_id), place)
)
SELECT
    *,
    lag(future_status, 3, 'current') OVER (PARTITION BY policy_id ORDER BY place) AS current_status,
    (future_status IN ('lapse', 'surrender'))::INTEGER AS target
FROM ahead
