WITH taken AS {{latest_entries}},
listed AS (SELECT registry_id, unnest(entry ->> '$.locations[*].country') AS written FROM taken),
sites AS (SELECT registry_id, {{fold: written}} AS country FROM listed WHERE country <> '')
SELECT country, count(DISTINCT registry_id) AS number_of_studies, count(country) AS sites,
    count(DISTINCT registry_id) FILTER (overall_status = 'RECRUITING') AS recruiting,
    {{percentage: number_of_studies, (SELECT count(*) FROM taken)}} AS percentage
FROM taken LEFT JOIN sites USING (registry_id) GROUP BY country
