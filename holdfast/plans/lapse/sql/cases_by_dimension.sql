-- Each case once for every dimension in which it has a segment.
SELECT *
FROM (
    SELECT target, net, base_face_amt, val_dt::VARCHAR AS val_dt, year(issue_dt)::VARCHAR AS issue_year,
        policy_age::VARCHAR AS policy_age
    FROM lapse_cases
) UNPIVOT (segment FOR dimension IN (val_dt, issue_year, policy_age))
