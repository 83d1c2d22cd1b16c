WITH winners AS {{winning_changes}},
members AS (
    FROM {{named_studies}} ANTI JOIN winners USING (study_key)
    UNION ALL BY NAME
    SELECT *, unnest({{condition_names: {{present: winners.conditions}}}}) AS condition_name
    FROM winners WHERE change_type <> 'DELETE'
), touched AS (
    SELECT condition_name FROM members WHERE change_id IS NOT NULL
    UNION SELECT condition_name FROM {{named_studies}} SEMI JOIN winners USING (study_key)
)
SELECT condition_name, count(study_key) AS number_of_studies, {{with_status: COMPLETED}} AS completed,
    {{with_status: RECRUITING}} AS recruiting, count(DISTINCT org_name) AS organizations,
    min(start_date) AS first_start, max(start_date) AS last_start, condition_name IN (FROM touched) AS touched
FROM (SELECT condition_name FROM conditions UNION FROM touched) LEFT JOIN members USING (condition_name) GROUP BY 1
