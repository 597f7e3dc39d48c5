-- The service notes with stripped text, and with their two request times as dates.
SELECT
    * EXCLUDE (sr_create_dt, sr_close_dt, action_type, sr_notes),
    CASE WHEN regexp_full_match(COLUMNS('_dt'), '\d{4}(-\d\d){3}(\.\d\d){2}\.\d{6}') AND COLUMNS('_dt') >= '0001'
        THEN try_strptime(COLUMNS('_dt'), '%Y-%m-%d-%H.%M.%S.%f')::DATE
    END,
    action_type, sr_notes
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), '')
    FROM service_requests
)
