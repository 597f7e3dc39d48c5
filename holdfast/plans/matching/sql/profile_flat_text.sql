SELECT profile_id, concat_ws(
    chr(10),
    'Candidate Name: ' || coalesce(nullif(regexp_replace(
        concat(doc ->> '$.name.first', ' ', doc ->> '$.name.last'), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'
    ), ''), 'Unknown'),
    'Current Title: ' || coalesce(doc ->> '$.work_experience[0].job_title', 'Unknown'),
    'Current Company: ' || coalesce(doc ->> '$.work_experience[0].organization', 'Unknown'),
    'Domain Space: ' || coalesce(doc ->> '$.enrichment.domain_space', 'Unknown'),
    'Functional Background: ' || coalesce(doc ->> '$.enrichment.functional_background', 'Unknown'),
    'PE Experience: ' || coalesce(doc ->> '$.enrichment.pe_backed_experience', 'Unknown'),
    'PE Companies: ' || array_to_string([
        company ->> '$' FOR company IN json_extract(doc, '$.enrichment.pe_backed_companies[*]')
        IF json_type(company) = 'VARCHAR'
    ], ', '),
    'Exit Experience: ' || coalesce(doc ->> '$.enrichment.exit_experience', 'Unknown'),
    'Company Financials: ' || coalesce(doc ->> '$.enrichment.company_financials', 'Unknown'),
    'Operating Metrics: ' || coalesce(doc ->> '$.enrichment.operating_metrics', 'Unknown'),
    'Tenure Stability: ' || coalesce(doc ->> '$.enrichment.tenure_stability', 'Unknown'),
    'Narrative Summary: ' || coalesce(doc ->> '$.narrative_summary', 'Unknown')
) AS flat_text
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM candidate_profiles)
WHERE ends_with(file_name, '.json') AND json_type(doc) = 'OBJECT'
