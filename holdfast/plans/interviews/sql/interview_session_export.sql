SELECT
    interview_id, coalesce(first_name, 'Unknown') AS first_name, coalesce(last_name, 'Unknown') AS last_name,
    job_role, stage, strftime(recorded_at, '%Y%m%d_%H%M%S') AS saved_at, transcript
FROM (
    SELECT
        interview_id,
        list({id: question_id, q: question_text, a: answer} ORDER BY question_no) AS transcript,
        arg_max(attempt_id, question_no) FILTER (accepted AND question_id = 'name') AS attempt_id
    FROM interview_final_answers
    GROUP BY interview_id
)
LEFT JOIN candidate_name_extraction USING (interview_id, attempt_id)
JOIN (
    SELECT interview_id, job_role, stage, recorded_at
    FROM interview_attempts
    QUALIFY row_number() OVER (PARTITION BY interview_id ORDER BY recorded_at DESC, attempt_id DESC) = 1
) USING (interview_id)
