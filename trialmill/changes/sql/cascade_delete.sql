WITH gone_studies AS (SELECT study_key FROM studies INTERSECT SELECT study_key FROM removal_requests),
gone_conditions AS (SELECT id FROM conditions INTERSECT SELECT condition_id FROM removal_requests)
SELECT 'study_conditions' AS table_name, study_key, condition_id FROM study_conditions
WHERE study_key IN (FROM gone_studies) OR condition_id IN (FROM gone_conditions)
UNION ALL SELECT 'studies', study_key, NULL FROM gone_studies
UNION ALL SELECT 'conditions', NULL, id FROM gone_conditions
