SELECT study_key, org_name, overall_status, start_date,
    CASE WHEN start_date IS NULL THEN 'missing' WHEN start_date > {{report_date}} THEN 'future'
        WHEN start_date < {{report_date}} - INTERVAL 100 YEAR THEN 'over_100_years' END AS issue,
    ({{report_date}} - start_date)::INTEGER AS days_since_start
FROM studies WHERE issue IS NOT NULL
