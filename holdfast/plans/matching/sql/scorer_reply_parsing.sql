WITH unfenced AS (
    SELECT DISTINCT reply_id, search_id, profile_id, try_cast(
        regexp_replace(reply, '^[\s\pZ\x0B\x85]*(```json)?[\s\pZ\x0B\x85]*', '', 'i')
            .regexp_replace('[\s\pZ\x0B\x85]*(```)?[\s\pZ\x0B\x85]*$', '')
        AS JSON
    ) AS doc
    FROM scorer_replies
), objects AS (
    SELECT *, doc ->> 'MatchScore' AS score, json_type(doc, '$.MatchScore') AS kind
    FROM unfenced
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    reply_id, search_id, profile_id,
    if(json_exists(doc, 'CandidateName'), doc ->> 'CandidateName', 'Unknown') AS candidate_name,
    if(json_exists(doc, 'CurrentTitle'), doc ->> 'CurrentTitle', 'Unknown') AS current_title,
    if(json_exists(doc, 'CurrentCompany'), doc ->> 'CurrentCompany', 'Unknown') AS current_company,
    if(json_exists(doc, 'IndustryExperience'), doc ->> 'IndustryExperience', '') AS industry_experience,
    if(json_exists(doc, 'LeadershipExperience'), doc ->> 'LeadershipExperience', '') AS leadership_experience,
    if(json_exists(doc, 'TrackRecordOfSuccess'), doc ->> 'TrackRecordOfSuccess', '') AS track_record_of_success,
    if(json_exists(doc, 'PrivateEquityExperience'), doc ->> 'PrivateEquityExperience', '')
        AS private_equity_experience,
    if(json_exists(doc, 'FunctionalExpertise'), doc ->> 'FunctionalExpertise', '') AS functional_expertise,
    if(json_exists(doc, 'CompanySizeExperience'), doc ->> 'CompanySizeExperience', '') AS company_size_experience,
    if(json_exists(doc, 'TenureStability'), doc ->> 'TenureStability', '') AS tenure_stability,
    CASE
        WHEN kind IS NULL THEN 0
        WHEN kind = 'BOOLEAN' THEN if(score = 'true', 1, 0)
        WHEN kind = 'DOUBLE' THEN try_cast(trunc(score::DOUBLE) AS BIGINT)
        WHEN regexp_full_match(score, ' *[+-]?\d+ *') THEN try_cast(score AS BIGINT)
    END AS match_score,
    if(json_exists(doc, 'Reasoning'), doc ->> 'Reasoning', '') AS reasoning
FROM objects
WHERE match_score IS NOT NULL
