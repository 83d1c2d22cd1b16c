WITH tested AS (
    SELECT 'registry_id' AS candidate, record_id, registry_id IS NULL AS has_null, count(*)
        OVER (PARTITION BY registry_id) AS size
    FROM registry_trials
    UNION ALL
    SELECT 'title_org_date', record_id, brief_title IS NULL OR org_name IS NULL OR start_date IS NULL,
        count(*) OVER (PARTITION BY brief_title, org_name, start_date)
    FROM registry_trials
)
SELECT candidate, record_id, if(has_null, 'null_key', 'repeated') AS problem, if(has_null, NULL, size) AS group_size
FROM tested WHERE has_null OR size > 1
