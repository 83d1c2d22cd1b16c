SELECT grouping(study_type, phase, org_class, start_year)::INTEGER AS rolled_up, study_type, phase, org_class,
    start_year,
    count(*) AS number_of_studies, count(DISTINCT org_name) AS organizations, {{with_status: COMPLETED}} AS completed,
    {{percentage: completed, number_of_studies}} AS completion_rate
FROM (SELECT *, year(start_date)::INTEGER AS start_year FROM studies)
GROUP BY CUBE (study_type, phase, org_class, start_year) HAVING count(*) > 0
