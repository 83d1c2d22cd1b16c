WITH linked AS (SELECT count(*) AS links FROM study_conditions GROUP BY study_key), outliers AS (
    SELECT 'no_conditions', 0
    UNION ALL SELECT 'many_conditions', count(*) FROM linked WHERE links > 10
    UNION ALL SELECT 'total_studies', count(*) FROM linked
)
SELECT * FROM {{check_results: outliers}}
