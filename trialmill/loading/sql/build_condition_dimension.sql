SELECT condition_name, row_number() OVER (ORDER BY condition_name) AS id, count(*) AS number_of_studies
FROM (SELECT unnest(names) AS condition_name FROM {{accepted_studies}}) GROUP BY condition_name
