WITH RECURSIVE nodes AS (
    SELECT response_id, entry_no, fetched_at, '$' AS path, coalesce(entry, 'null') AS node FROM {{api_entries}}
    UNION ALL
    SELECT response_id, entry_no, fetched_at, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        coalesce(child.value, 'null')
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), declared_leaves AS (
    SELECT unnest([
        '$.identification.registryId', '$.identification.briefTitle', '$.identification.fullTitle',
        '$.identification.organization.fullName', '$.identification.organization.class',
        '$.status.overallStatus', '$.status.startDate', '$.status.completionDate',
        '$.design.studyType', '$.design.phases[]', '$.design.enrollment', '$.conditions[]',
        '$.interventions[].type', '$.interventions[].name', '$.locations[].facility', '$.locations[].country'
    ]) AS leaf
)
SELECT *, EXISTS (
    FROM declared_leaves WHERE starts_with(leaf, path) AND leaf[length(path) + 1] IN ('', '.', '[')
) AS declared
FROM (
    SELECT path,
        CASE WHEN json_type(node) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
        count(*) AS occurrences, count(DISTINCT (response_id, entry_no)) AS entries, min(fetched_at) AS first_seen
    FROM nodes GROUP BY 1, 2
)
