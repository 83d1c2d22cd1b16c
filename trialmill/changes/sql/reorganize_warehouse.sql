WITH whole_links AS (
    FROM study_conditions SEMI JOIN studies USING (study_key) SEMI JOIN conditions ON id = condition_id
), of_studies AS (SELECT *, study_key IN (SELECT study_key FROM whole_links) AS joined FROM studies),
of_conditions AS (SELECT *, id IN (SELECT condition_id FROM whole_links) AS joined FROM conditions),
of_links AS (SELECT *, (study_key, condition_id) IN (FROM whole_links) AS joined FROM study_conditions)
(
    WITH profiled AS (FROM of_studies)
    SELECT 'studies' AS table_name, * FROM (
        {{column_statistics: study_key}} UNION ALL {{column_statistics: overall_status}}
        UNION ALL {{column_statistics: phase}} UNION ALL {{column_statistics: study_type}}
        UNION ALL {{column_statistics: start_date}}
    )
) UNION ALL (
    WITH profiled AS (FROM of_conditions)
    SELECT 'conditions', * FROM ({{column_statistics: id}} UNION ALL {{column_statistics: condition_name}})
) UNION ALL (
    WITH profiled AS (FROM of_links)
    SELECT 'study_conditions', * FROM ({{column_statistics: study_key}} UNION ALL {{column_statistics: condition_id}})
)
