WITH ranked AS (
    SELECT *, count(*) OVER twins - 1 AS dropped,
        row_number() OVER (twins ORDER BY start_date NULLS LAST, study_key) AS oldest,
        row_number() OVER (twins ORDER BY start_date DESC NULLS LAST, study_key) AS newest,
        row_number() OVER (twins ORDER BY list_count([
            brief_title, full_title, org_name, org_class, responsible_party, overall_status, study_type, phase,
            start_date::VARCHAR, standard_age, primary_purpose, enrollment::VARCHAR
        ]) DESC, study_key) AS most_complete
    FROM studies WINDOW twins AS (PARTITION BY brief_title, org_name)
)
SELECT rule, study_key, brief_title, org_name, start_date, dropped
FROM ranked UNPIVOT (place FOR rule IN (oldest, newest, most_complete)) WHERE place = 1 AND dropped > 0
