WITH terms AS (
    SELECT term, count(*) AS mentions, regexp_replace(term, '[^\pL\p{Nd}]', '', 'g') AS core
    FROM (SELECT unnest({{condition_names: conditions}}) AS term FROM {{export_cells}}) GROUP BY term
)
SELECT term, nullif(first(term) OVER (alike ORDER BY mentions DESC, term), term) AS replaced_by, mentions, count(*)
    OVER alike AS spellings
FROM terms WINDOW alike AS (PARTITION BY core, if(core = '', term, ''))
