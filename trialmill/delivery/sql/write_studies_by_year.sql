SELECT year(start_date)::INTEGER AS start_year, overall_status, count(*) AS number_of_studies,
    min(start_date) AS first_start, max(start_date) AS last_start, min(study_key) AS lowest_key
FROM studies GROUP BY ALL
