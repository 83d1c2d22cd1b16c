WITH names AS (
    SELECT condition_name, count(DISTINCT study_key) AS n, {{with_status: COMPLETED}} AS completed_studies
    FROM study_conditions JOIN conditions ON id = condition_id LEFT JOIN studies USING (study_key) GROUP BY 1
)
SELECT condition_name, n AS number_of_studies, {{percentage: n, (SELECT count(*) FROM studies)}} AS coverage_percentage,
    completed_studies
FROM names ORDER BY n DESC, condition_name LIMIT 20
