WITH finished AS (
    SELECT study_type, phase, (completion_date - start_date)::INTEGER AS days FROM {{latest_records}}
    WHERE overall_status = 'COMPLETED' AND completion_date >= start_date
)
SELECT study_type, phase, count(*) AS number_of_studies, {{mean_to_a_tenth: days}} AS average_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
FROM finished GROUP BY 1, 2
