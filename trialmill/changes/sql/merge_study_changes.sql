WITH winners AS {{winning_changes}}
SELECT study_key, brief_title, full_title, org_name, org_class, responsible_party, overall_status, study_type, phase,
    start_date, standard_age, primary_purpose, enrollment, change_id AS last_change_id
FROM (
    SELECT * FROM studies ANTI JOIN winners USING (study_key)
    UNION ALL BY NAME
    SELECT winners.*, enrollment FROM winners LEFT JOIN studies USING (study_key) WHERE change_type <> 'DELETE'
)
