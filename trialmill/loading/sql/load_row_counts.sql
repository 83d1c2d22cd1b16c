WITH keyed AS {{keyed_rows}}, kept AS (SELECT * FROM keyed WHERE src_row = kept_src_row),
variants AS (SELECT * EXCLUDE src_row, min(src_row) AS first_row, count(*) AS copies FROM keyed GROUP BY ALL)
SELECT (SELECT count(*) FROM keyed) AS rows_read, count(*) AS rows_unique,
    (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM variants WHERE first_row = kept_src_row) AS exact_repeats,
    count(*) FILTER (overall_status <> {{recoded: overall_status}}) AS statuses_recoded,
    count(*) FILTER ({{is_status: overall_status}}) AS rows_strict,
    (SELECT count(*) FROM {{accepted_studies}}) AS rows_accepted
FROM kept
