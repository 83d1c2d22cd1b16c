WITH repeated AS (
    SELECT brief_title, org_name, list(start_date) AS dates FROM studies GROUP BY ALL HAVING len(dates) >= 2
)
SELECT brief_title, org_name, len(dates) AS num_records, len(list_distinct(dates)) AS distinct_dates,
    left(brief_title, 50) || '...' AS title_label, left(org_name, 30) || '...' AS org_label,
    count(*) OVER () AS num_duplicate_groups
FROM repeated ORDER BY num_records DESC, brief_title, org_name LIMIT 5
