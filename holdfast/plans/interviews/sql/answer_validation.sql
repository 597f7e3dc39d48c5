SELECT
    attempt_id, interview_id, question_id,
    CASE
        WHEN corrected IS NULL THEN 'no_audio'
        WHEN corrected = '' THEN 'empty'
        WHEN contains(lower(corrected), 'use complete sentences') THEN 'prompt_echo'
        WHEN regexp_matches(lower(corrected), 'thank you|thanks|see y(ou|a|''all)|goodbye') THEN 'closing_phrase'
        WHEN length(corrected) < if(question_id ILIKE '%role%', 1, if(question_id ILIKE 'name', 2, 3)) THEN 'too_short'
        ELSE 'ok'
    END AS reason,
    reason = 'ok' AS is_valid
FROM corrected_attempts
WHERE question_id <> 'outro'
