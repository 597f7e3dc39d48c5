SELECT
    conv_id, (row_number() OVER talk // 2 + 1)::INTEGER AS pair_no, turn AS question_turn, text AS question,
    lead(turn) OVER talk AS answer_turn, lead(text) OVER talk AS answer
FROM (SELECT DISTINCT * FROM conversations)
WHERE turn IS NOT NULL AND role IS DISTINCT FROM 'system'
WINDOW talk AS (PARTITION BY conv_id ORDER BY turn, role NULLS FIRST, text NULLS FIRST)
QUALIFY row_number() OVER talk % 2 = 1
