WITH unseen AS (SELECT unnest(names) AS condition_name FROM {{accepted_studies}} EXCEPT SELECT condition_name
    FROM conditions)
SELECT condition_name, min(id) AS existing_id, min(id) AS id FROM conditions GROUP BY 1
UNION ALL
SELECT condition_name, NULL, (SELECT coalesce(max(id), 0) FROM conditions) + row_number()
    OVER (ORDER BY condition_name) FROM unseen
