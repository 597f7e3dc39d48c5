SELECT
    search_id, row_number() OVER (PARTITION BY search_id ORDER BY match_score DESC, profile_id)::INTEGER AS rank,
    profile_id, reply_id, match_score, candidate_name, current_title, current_company, reasoning
FROM scorer_reply_parsing
WHERE reply_id IN (SELECT max(reply_id) FROM scorer_reply_parsing GROUP BY search_id, profile_id)
QUALIFY rank <= 5
