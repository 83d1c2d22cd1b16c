WITH appended AS (SELECT * FROM {{accepted_studies}} ANTI JOIN studies USING (study_key)), links AS (
    SELECT study_key, name, (SELECT min(id) FROM conditions WHERE condition_name = name)
    FROM (SELECT study_key, unnest(names) AS name FROM appended)
    UNION
    SELECT study_key, condition_name, id FROM study_conditions JOIN conditions ON id = condition_id
)
SELECT study_key, brief_title, org_name, string_agg(name, ' | ' ORDER BY name) AS conditions_list
FROM appended LEFT JOIN links USING (study_key) GROUP BY ALL
