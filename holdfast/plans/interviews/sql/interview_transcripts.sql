SELECT
    interview_id,
    string_agg('Q: ' || question_text || chr(10) || 'A: ' || answer, chr(10) ORDER BY question_no) AS transcript,
    coalesce(list(question_text ORDER BY question_no) FILTER (
        question_id <> 'outro'
        AND (lower(answer) = '[no audio detected]' OR len(regexp_extract_all(answer, '[^\s\pZ\x0B\x85]+')) <= 2)
    ), []) AS unclear_questions,
    len(unclear_questions)::INTEGER AS unclear_count
FROM interview_final_answers
GROUP BY interview_id
