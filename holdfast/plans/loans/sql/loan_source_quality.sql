WITH assessed AS (
    SELECT data_source AS source, * EXCLUDE (line_no), 'constant' AS load_timestamp FROM standardized_loans
), nulls AS (
    SELECT *
    FROM (SELECT source, count(*) - count(COLUMNS(* EXCLUDE (source))) FROM assessed GROUP BY source)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (source))))
    WHERE column_name <> if(source = 'system_a', 'agency', 'property_type')
), sizes AS (
    SELECT source, sum(copies)::BIGINT AS total_records, total_records - count(*) AS duplicate_records
    FROM (SELECT *, count(*) AS copies FROM assessed GROUP BY ALL)
    GROUP BY source
)
SELECT
    source AS data_source, column_name, missing, total_records, duplicate_records,
    1 - sum(missing) OVER (PARTITION BY source) / (29 * total_records) - duplicate_records / total_records
        AS quality_score
FROM nulls JOIN sizes USING (source)
