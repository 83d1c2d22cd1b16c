-- The ten leading organisations, when a study weighs $1.
SELECT org_name, sum($1)::BIGINT AS number_of_studies,
    (SELECT count(DISTINCT condition_id) FROM study_conditions JOIN studies o USING (study_key)
        WHERE o.org_name = s.org_name) AS num_unique_conditions,
    sum(if(overall_status = 'COMPLETED', $1, 0))::BIGINT AS completed,
    {{percentage: completed, number_of_studies}} AS completion_rate
FROM {{counted_studies}} s GROUP BY org_name HAVING number_of_studies > 1 ORDER BY 2 DESC, 1 LIMIT 10
