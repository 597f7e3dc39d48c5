SELECT DISTINCT
    attempt_id,
    nfc_normalize(answer_text).regexp_replace('[–—]', '-', 'g').regexp_replace('[‘’“”]', '"', 'g') AS normalized,
    coalesce(normalized <> answer_text, false) AS changed
FROM interview_attempts
