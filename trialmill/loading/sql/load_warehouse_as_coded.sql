WITH kept AS (
    SELECT {{study_key: ''}} AS study_key, {{readable_date: start_date}} AS parsed,
        if(parsed IS NULL, NULL, len(string_split(start_date, '-'))) AS form,
        * REPLACE (NULL::VARCHAR AS phase,
            if(overall_status = 'AVAILABLE', overall_status, {{recoded: overall_status}}) AS overall_status)
    FROM {{export_cells}} QUALIFY src_row = min(src_row) OVER (PARTITION BY study_key)
), first_date AS (SELECT form FROM kept WHERE start_date IS NOT NULL ORDER BY src_row LIMIT 1)
SELECT study_key, brief_title, org_name, overall_status, phase,
    if(form <> (SELECT form FROM first_date), NULL, parsed) AS start_date,
    len({{condition_names: conditions}}) AS number_of_conditions
FROM kept WHERE len({{broken_constraints}}) = 0
