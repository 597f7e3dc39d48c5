SELECT
    attempt_id, interview_id,
    regexp_matches(text, 'c[efotm]o|president|founder|director|manager|vp|chief|owner|partner|head|lead') AS has_title,
    regexp_matches(text, 'io|co|seo|see ?o|fo|seaphone|ku|koo|c [efo] o|c\.[efo]\.o') AS has_variant,
    has_title OR has_variant AS likely_executive
FROM (SELECT *, coalesce(lower(corrected), '') AS text FROM corrected_attempts)
WHERE question_id ILIKE '%role%'
