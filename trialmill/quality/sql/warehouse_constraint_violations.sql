SELECT 'studies.study_key:primary_key' AS constraint_name, coalesce(study_key, '') AS offender,
    count(*) AS number_of_rows
FROM studies GROUP BY study_key HAVING count(*) > 1 OR study_key IS NULL
UNION ALL SELECT 'conditions.id:primary_key', concat(id), count(*) FROM conditions GROUP BY id
    HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'conditions.condition_name:unique', condition_name, count(*) FROM conditions
GROUP BY condition_name HAVING count(condition_name) > 1
UNION ALL SELECT 'study_conditions:primary_key', concat_ws('|', study_key, condition_id), count(*) FROM study_conditions
GROUP BY study_key, condition_id HAVING count(*) > 1 OR study_key IS NULL OR condition_id IS NULL
UNION ALL SELECT 'study_conditions.study_key:foreign_key', study_key, count(*)
FROM study_conditions ANTI JOIN studies USING (study_key) WHERE study_key IS NOT NULL GROUP BY study_key
UNION ALL SELECT 'study_conditions.condition_id:foreign_key', concat(condition_id), count(*)
FROM study_conditions ANTI JOIN conditions ON id = condition_id WHERE condition_id IS NOT NULL GROUP BY condition_id
UNION ALL SELECT 'studies.' || broken[1] || ':' || broken[2], study_key, 1
FROM (SELECT study_key, unnest({{broken_constraints}}) AS broken FROM studies)
UNION ALL SELECT 'studies.study_key:length', study_key, 1 FROM studies WHERE length(rtrim(study_key, ' ')) > 16
UNION ALL SELECT 'conditions.condition_name:not_null', concat(id), 1 FROM conditions WHERE condition_name IS NULL
