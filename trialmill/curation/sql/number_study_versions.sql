SELECT study_key, first(study_key) OVER history AS first_study_key, (row_number() OVER history)::INTEGER AS version_no,
    count(*) OVER (PARTITION BY brief_title, org_name) AS versions, start_date,
    (start_date - lag(start_date) OVER history)::INTEGER AS days_since_previous
FROM studies WINDOW history AS (PARTITION BY brief_title, org_name ORDER BY start_date NULLS LAST, study_key)
