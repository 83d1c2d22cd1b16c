WITH counts AS (
    SELECT year(start_date)::INTEGER AS year, condition_name, count(*) AS n FROM {{named_studies}}
        WHERE start_date IS NOT NULL GROUP BY ALL
), totals AS (SELECT year(start_date) AS year, count(*) AS total FROM studies GROUP BY ALL)
SELECT c.year, row_number() OVER (PARTITION BY c.year ORDER BY c.n DESC, c.condition_name)::INTEGER AS place,
    c.condition_name,
    c.n AS number_of_studies, coalesce(p.n, 0) AS previous_year_studies,
        {{percentage: c.n, total}} AS coverage_percentage
FROM counts c JOIN totals ON totals.year = c.year
    LEFT JOIN counts p ON p.year = c.year - 1 AND p.condition_name = c.condition_name
QUALIFY place <= 5
