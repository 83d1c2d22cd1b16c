SELECT study_key, brief_title, overall_status, phase, study_type, start_date, (
    SELECT string_agg(condition_name, ' | ' ORDER BY condition_name)
    FROM study_conditions l JOIN conditions ON id = condition_id WHERE l.study_key = studies.study_key
) AS conditions_list
FROM studies
