-- Every export row with its key and the first row of that key.
SELECT *, min(src_row) OVER (PARTITION BY study_key) AS kept_src_row
FROM (SELECT {{study_key: org_name}} AS study_key, * FROM {{export_cells}})
