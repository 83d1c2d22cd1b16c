WITH sound AS (
    SELECT *, if(brief_title = '' OR org_name = '', study_key, first(study_key) OVER (
        PARTITION BY brief_title, org_name ORDER BY start_date NULLS LAST, study_key)) AS kept_key
    FROM studies WHERE len({{broken_constraints}}) = 0 AND length(rtrim(study_key, ' ')) <= 16
), names AS (
    SELECT kept_key, condition_name, bool_and(study_key <> kept_key) AS gained
    FROM sound JOIN study_conditions USING (study_key) JOIN conditions ON id = condition_id
    GROUP BY ALL
)
SELECT study_key, brief_title, org_name, overall_status, start_date,
    (SELECT count(*) - 1 FROM sound other WHERE other.kept_key = kept.study_key) AS merged_studies,
    (SELECT string_agg(condition_name, ' | ' ORDER BY condition_name) FROM names WHERE names.kept_key = kept.study_key)
        AS conditions_list,
    (SELECT count(*) FROM names WHERE gained AND names.kept_key = kept.study_key) AS gained_conditions
FROM sound kept WHERE study_key = kept_key
