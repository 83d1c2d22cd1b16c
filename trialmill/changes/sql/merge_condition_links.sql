WITH winners AS {{winning_changes}},
before AS (SELECT DISTINCT study_key, condition_name FROM study_conditions JOIN conditions ON id = condition_id),
    after AS (
    SELECT * FROM before ANTI JOIN winners USING (study_key)
    UNION
    SELECT study_key, unnest({{condition_names: {{present: winners.conditions}}}}) FROM winners
        WHERE change_type <> 'DELETE'
)
SELECT after.*, before.study_key IS NULL AS is_new FROM after LEFT JOIN before USING (study_key, condition_name)
