SELECT
    interview_id, question_no, category,
    len(regexp_extract_all(answer, '[^\s\pZ\x0B\x85]+'))::INTEGER AS words,
    CASE WHEN words < 5 THEN 'short' WHEN words > 100 THEN 'long' ELSE 'good' END AS length
FROM interview_final_answers
WHERE question_id <> 'outro' AND answer <> '[No audio detected]'
