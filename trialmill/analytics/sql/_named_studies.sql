-- Every study once for each condition name that it is linked to.
SELECT DISTINCT studies.*, condition_name
    FROM studies JOIN study_conditions USING (study_key) JOIN conditions ON id = condition_id
