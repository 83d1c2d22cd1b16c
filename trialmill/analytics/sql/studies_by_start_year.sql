SELECT year(start_date)::INTEGER AS year, count(*) AS number_of_studies, {{with_status: COMPLETED}} AS completed,
    {{with_status: RECRUITING}} AS recruiting, {{with_status: SUSPENDED}} AS suspended,
    {{percentage: completed, number_of_studies}} AS completion_rate
FROM studies GROUP BY 1 HAVING count(start_date) > 0
