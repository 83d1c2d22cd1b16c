WITH sides AS (
    SELECT 'old' AS side, * FROM studies UNION ALL BY NAME SELECT 'new' AS side, * EXCLUDE names
        FROM {{accepted_studies}}
), cells AS (
    SELECT study_key, name, max(value) FILTER (side = 'old') AS before, max(value) FILTER (side = 'new') AS after,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS difference
    FROM (SELECT * REPLACE (start_date::VARCHAR AS start_date) FROM sides) UNPIVOT INCLUDE NULLS (value FOR name IN (
        brief_title, full_title, org_name, org_class, responsible_party, overall_status, study_type, phase, start_date,
        standard_age, primary_purpose
    ))
    GROUP BY 1, 2
)
SELECT study_key, difference,
    string_agg(name, ',' ORDER BY name) FILTER (difference = 'changed' AND before IS DISTINCT FROM after)
        AS changed_columns,
    max(before) FILTER (name = 'overall_status') AS old_status,
        max(after) FILTER (name = 'overall_status') AS new_status
FROM cells GROUP BY 1, 2 HAVING difference <> 'changed' OR changed_columns IS NOT NULL
