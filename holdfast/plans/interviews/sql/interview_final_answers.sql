SELECT
    a.interview_id, question_no, attempt_id, a.question_id, category, question_text,
    if(a.question_id = 'outro', '[Interview completed]', coalesce(corrected, '[No audio detected]')) AS answer,
    coalesce(is_valid, true) AS accepted,
    count(*) OVER question AS attempts
FROM corrected_attempts a
LEFT JOIN answer_validation USING (attempt_id)
WHERE attempt_no <= 3
WINDOW question AS (PARTITION BY a.interview_id, question_no)
QUALIFY row_number() OVER (
    question ORDER BY accepted DESC, if(accepted, 1, -1) * attempt_no, if(accepted, 1, -1) * attempt_id
) = 1
