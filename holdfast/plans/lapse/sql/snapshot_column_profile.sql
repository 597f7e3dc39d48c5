SELECT
    column_name, facts.filled AS non_null, facts.different AS distinct_values,
    if(facts.kind IN ('VARCHAR', 'DATE'), NULL, facts.lowest)::DOUBLE AS min_number,
    if(facts.kind IN ('VARCHAR', 'DATE'), NULL, facts.highest)::DOUBLE AS max_number,
    if(facts.kind IN ('VARCHAR', 'DATE'), facts.lowest, NULL) AS min_text,
    if(facts.kind IN ('VARCHAR', 'DATE'), facts.highest, NULL) AS max_text
FROM (
    SELECT {
        kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
        lowest: min(COLUMNS(*))::VARCHAR, highest: max(COLUMNS(*))::VARCHAR
    }
    FROM policy_snapshots
) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
