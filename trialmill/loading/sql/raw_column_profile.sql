SELECT column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values,
    min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
    count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS integer_values,
        count({{readable_date: value}}) AS date_values,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency FROM {{cells_by_column}})
    GROUP BY column_name
