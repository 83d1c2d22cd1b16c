SELECT study_key, brief_title, org_name, overall_status, phase, start_date, enrollment, 'existing' AS origin
    FROM studies
UNION ALL
SELECT study_key, brief_title, org_name, overall_status, phase, start_date, NULL, 'appended'
FROM {{accepted_studies}} ANTI JOIN studies USING (study_key)
