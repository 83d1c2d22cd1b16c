-- Every study with a flag for each thing that can be wrong with it.
SELECT *, brief_title = '' AS empty_title, start_date IS NULL AS missing_date,
    coalesce(start_date > {{report_date}}, false) AS future_date, links = 0 AS unlinked, links > 10 AS overlinked,
    count(*) OVER (PARTITION BY brief_title, org_name) > 1 AS duplicate
FROM {{counted_studies}}
