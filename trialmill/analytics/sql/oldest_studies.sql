SELECT study_key, brief_title, org_name, start_date, ({{report_date}} - start_date)::INTEGER AS duration_days,
    overall_status, links AS number_of_conditions
FROM {{counted_studies}} WHERE duration_days IS NOT NULL ORDER BY duration_days DESC, study_key LIMIT 10
