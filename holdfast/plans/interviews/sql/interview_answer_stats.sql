WITH counted AS (
    SELECT
        interview_id, category AS own_category, unnest(['interview', 'category']) AS level,
        len(regexp_extract_all(answer, '[^\s\pZ\x0B\x85]+')) AS words
    FROM interview_final_answers
    WHERE question_id <> 'outro' AND answer <> '[No audio detected]'
)
SELECT
    interview_id, level, if(level = 'category', own_category, NULL) AS category,
    count(*) AS answers,
    sum(words)::BIGINT AS total_words,
    count(*) FILTER (words < 5) AS short_answers,
    count(*) FILTER (words BETWEEN 5 AND 100) AS good_answers,
    count(*) FILTER (words > 100) AS long_answers,
    if(level = 'interview', total_words // answers, total_words / answers) AS mean_words,
    if(level = 'interview', 100 * answers / 9, NULL) AS completion_pct,
    if(level = 'interview', if(mean_words < 30, 'brief', if(mean_words > 80, 'long', 'balanced')), NULL) AS band
FROM counted
WHERE level = 'interview' OR own_category IS NOT NULL
GROUP BY interview_id, level, category
