SELECT
    snapshot_id, event_id, party_id,
    ['Pre-1992', '1992-2000', '2001-2010', '2011+'][
        len([edge FOR edge IN [0, 1992, 2000, 2010, 2025] IF edge < year(issue_dt)])
    ] AS issue_cohort,
    ['<50K', '50K-100K', '100K-250K', '250K-500K', '500K+'][
        len([edge FOR edge IN [0, 50000, 100000, 250000, 500000] IF edge < base_face_amt])
    ] AS face_tier,
    ['<30', '30-40', '40-50', '50-60', '60-70', '70-80', '80+'][
        len([edge FOR edge IN [0, 30, 40, 50, 60, 70, 80, 100] IF edge < attained_age])
    ] AS age_bucket,
    policy_age / 12 AS policy_years,
    (CASE gndr_cd WHEN 'M' THEN 1 WHEN 'F' THEN 0 ELSE 0.5 END)::DOUBLE AS gender_code,
    if(smoking_habit = 'Y', 1, 0) AS smoking_risk
FROM shareable_rows
