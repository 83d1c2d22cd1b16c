WITH keyed AS (
    SELECT *, unnest(['documented', 'as_coded']) AS recipe,
        unnest([{{study_key: org_name}}, {{study_key: ''}}]) AS study_key
    FROM {{export_cells}}
)
SELECT recipe, study_key, count(*) AS number_of_rows,
    count(DISTINCT [brief_title, full_title, org_name, start_date]) AS identities,
    count(DISTINCT [org_name]) AS organizations
FROM keyed GROUP BY 1, 2 HAVING identities > 1
