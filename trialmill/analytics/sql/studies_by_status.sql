WITH aged AS (SELECT overall_status, {{report_date}} - start_date AS age, count(*) OVER () AS total FROM studies)
SELECT overall_status, count(*) AS number_of_studies, {{percentage: count(*), max(total)}} AS percentage,
    count(age) AS with_start_date, {{mean_to_a_tenth: age}} AS average_days_since_start
FROM aged GROUP BY 1
