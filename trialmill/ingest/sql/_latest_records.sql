-- The newest database record of each registry id.
SELECT * FROM registry_trials WHERE registry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
