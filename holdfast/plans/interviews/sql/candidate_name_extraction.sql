WITH found AS (
    SELECT
        attempt_id, interview_id,
        regexp_extract_all(
            regexp_extract(corrected, '(?i:my name is)(([\s\pZ\x0B\x85]+[A-Za-z]+){2})', 1), '[A-Za-z]+'
        ) AS introduced,
        regexp_extract_all(corrected, '[\pL\pN_]+') AS words,
        [word FOR word IN words IF regexp_full_match(word, '[A-Z][a-z]+')] AS capitalised,
        CASE WHEN len(introduced) = 2 THEN 1 WHEN len(capitalised) > 1 THEN 2 ELSE greatest(5 - len(words), 3) END
            AS rule,
        [introduced, capitalised, words, words || ['Unknown'], ['Unknown', 'User']][rule][:2] AS parts
    FROM corrected_attempts
    WHERE question_id = 'name' AND answer_text IS NOT NULL
), cased AS (
    SELECT *, [
        array_to_string([
            if(regexp_matches(part[i - 1], '\pL'), lower(part[i]), upper(part[i]))
            FOR i IN generate_series(1, len(part))
        ], '')
        FOR part IN parts
    ] AS names
    FROM found
)
SELECT attempt_id, interview_id, names[1] AS first_name, names[2] AS last_name, rule::INTEGER AS rule FROM cased
