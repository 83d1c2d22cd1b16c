WITH listed AS (SELECT registry_id, overall_status, unnest(entry ->> '$.interventions[*].name') AS name
    FROM {{latest_entries}}),
used AS (SELECT DISTINCT registry_id, overall_status, {{fold: name}} AS intervention FROM listed)
SELECT intervention, count(*) AS number_of_studies, {{with_status: COMPLETED}} AS completed,
    {{percentage: completed, number_of_studies}} AS completion_rate
FROM used WHERE intervention <> '' GROUP BY 1 HAVING count(*) >= 2
