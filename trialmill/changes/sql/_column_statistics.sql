-- The figures of the column $1 of the table "profiled", which marks its joined rows.
SELECT '$1' AS column_name, count(*) AS row_count, count(*) FILTER (joined) AS joined_rows,
    count(*) - count($1) AS nulls, count(DISTINCT $1) AS distinct_values, coalesce(max(frequency), 0) AS top_count,
    min($1)::VARCHAR AS lowest, max($1)::VARCHAR AS highest
FROM (SELECT *, count($1) OVER (PARTITION BY $1) AS frequency FROM profiled)
