SELECT study_key, brief_title, links AS num_conditions, if(links = 0, 'no_conditions', 'many_conditions') AS issue
FROM {{counted_studies}} WHERE links NOT BETWEEN 1 AND 10
