WITH judged AS (
    SELECT *, true NOT IN (empty_title, missing_date, future_date, unlinked, overlinked, duplicate) AS clean
    FROM {{study_problems}}
)
SELECT org_name, count(*) AS number_of_studies,
    count(*) FILTER (empty_title) AS empty_titles, count(*) FILTER (missing_date) AS missing_dates,
    count(*) FILTER (future_date) AS future_dates, count(*) FILTER (unlinked) AS no_conditions,
    count(*) FILTER (overlinked) AS many_conditions, count(*) FILTER (duplicate) AS duplicate_studies,
    {{percentage: count(*) FILTER (clean), count(*)}} AS clean_percentage
FROM judged GROUP BY org_name
