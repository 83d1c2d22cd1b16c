WITH outliers AS (
    SELECT 'no_conditions', count(*) FROM {{counted_studies}} WHERE links = 0
    UNION ALL SELECT 'many_conditions', count(*) FROM {{counted_studies}} WHERE links > 10
)
SELECT * FROM {{check_results: outliers}}
