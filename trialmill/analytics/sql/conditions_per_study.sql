SELECT links AS num_conditions, count(*) AS number_of_studies,
    {{percentage: count(*), (SELECT count(*) FROM studies)}} AS percentage
FROM {{counted_studies}} GROUP BY links
