-- The newest API entry of each registry id.
SELECT * FROM {{api_entries}} WHERE registry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
