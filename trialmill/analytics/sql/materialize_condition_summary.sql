SELECT condition_name, count(study_key) AS number_of_studies, {{with_status: COMPLETED}} AS completed,
    {{with_status: RECRUITING}} AS recruiting, count(DISTINCT org_name) AS organizations,
    min(start_date) AS first_start, max(start_date) AS last_start
FROM (SELECT DISTINCT condition_name FROM conditions) LEFT JOIN {{named_studies}} USING (condition_name) GROUP BY 1
