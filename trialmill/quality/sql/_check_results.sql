-- The quality report, with the metrics of check 5 taken from the relation $1.
WITH metrics(check_id, metric, value) AS (
    SELECT 1, 'duplicate_names', count(*) FROM (SELECT 1 FROM conditions GROUP BY condition_name HAVING count(*) > 1)
    UNION ALL SELECT 2, 'orphan_conditions', count(DISTINCT condition_id) FROM study_conditions
        ANTI JOIN conditions ON id = condition_id
    UNION ALL SELECT 2, 'orphan_studies', count(DISTINCT study_key) FROM study_conditions
        ANTI JOIN studies USING (study_key)
    UNION ALL SELECT 3, 'total', count(*) FROM studies
    UNION ALL SELECT 3, 'empty_titles', count(*) FROM studies WHERE coalesce(brief_title, '') = ''
    UNION ALL SELECT 3, 'empty_orgs', count(*) FROM studies WHERE coalesce(org_name, '') = ''
    UNION ALL SELECT 3, 'empty_statuses', count(*) FROM studies WHERE overall_status IS NULL
    UNION ALL SELECT 3, 'empty_dates', count(*) FROM studies WHERE start_date IS NULL
    UNION ALL SELECT 4, 'nulls', count(*) FROM studies WHERE start_date IS NULL
    UNION ALL SELECT 4, 'future', count(*) FROM studies WHERE start_date > {{report_date}}
    UNION ALL SELECT 4, 'year_2026_plus', count(*) FROM studies WHERE year(start_date) >= 2026
    UNION ALL SELECT 5, * FROM $1
    UNION ALL SELECT 6, 'num_duplicate_groups', count(*)
        FROM (SELECT 1 FROM studies GROUP BY brief_title, org_name HAVING count(*) > 1)
), judged AS (
    SELECT *, bool_or(value > 0 AND metric NOT IN ('total', 'total_studies', 'year_2026_plus'))
        OVER (PARTITION BY check_id) AS failed
    FROM metrics
)
SELECT check_id, metric, value, if(failed, 'FAIL', 'OK') AS status FROM judged
UNION ALL SELECT 0, 'failed_checks', count(DISTINCT check_id), if(count(*) > 0, 'FAIL', 'OK') FROM judged WHERE failed
