SELECT column_name, count(src_row) FILTER (coalesce(written, '') = '') AS source_nulls,
    count(*) FILTER (written <> '' AND value IS NULL) AS token_nulls,
    count(value) FILTER (column_name = 'start_date' AND parsed IS NULL) AS coerced_nulls,
    count(value) - coerced_nulls AS kept,
    count(parsed) FILTER (column_name = 'start_date' AND value NOT LIKE '%-%-%') AS incomplete_dates
FROM (SELECT *, {{readable_date: value}} AS parsed FROM {{cells_by_column}}) GROUP BY column_name
