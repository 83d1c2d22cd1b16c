WITH edits AS (
    SELECT study_key,
        first(changed_at ORDER BY changed_at, change_id) FILTER (change_type = 'INSERT') AS inserted_at,
        first(changed_by ORDER BY changed_at, change_id) FILTER (change_type = 'INSERT') AS inserted_by,
        max(changed_at) AS modified_at, last(changed_by ORDER BY changed_at, change_id) AS modified_by,
        count(DISTINCT change_id) AS changes, count(DISTINCT changed_by) AS editors,
        last(change_type ORDER BY changed_at, change_id) = 'DELETE' AS deleted
    FROM study_changes GROUP BY study_key
)
SELECT study_key, if(studies.study_key IS NULL, inserted_at, created_at) AS created_at,
    if(studies.study_key IS NULL, inserted_by, NULL) AS created_by, modified_at, modified_by,
    coalesce(changes, 0) AS changes, coalesce(editors, 0) AS editors, coalesce(deleted, false) AS deleted
FROM studies FULL JOIN edits USING (study_key)
