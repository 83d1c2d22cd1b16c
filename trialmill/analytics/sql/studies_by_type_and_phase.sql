WITH groups AS (SELECT study_type, phase AS stored, count(*) AS n, {{with_status: COMPLETED}} AS completed FROM studies
    GROUP BY 1, 2)
SELECT study_type, ifnull(stored, 'NOT_SPECIFIED') AS phase, n AS number_of_studies,
    {{percentage: n, (SELECT count(*) FROM studies)}} AS percentage, completed,
        {{percentage: completed, n}} AS completion_rate
FROM groups
