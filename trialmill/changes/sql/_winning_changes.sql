-- Each study's last valid change.
SELECT * FROM study_changes WHERE {{is_valid_change}}
QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY changed_at DESC, change_id DESC) = 1
