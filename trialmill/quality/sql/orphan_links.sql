SELECT study_key, condition_id,
    study_key NOT IN (SELECT study_key FROM studies) AS study_missing,
    condition_id NOT IN (SELECT id FROM conditions) AS condition_missing
FROM study_conditions
WHERE study_key NOT IN (SELECT study_key FROM studies) OR condition_id NOT IN (SELECT id FROM conditions)
