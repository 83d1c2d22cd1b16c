WITH runs AS (
    SELECT src_row, [{{strip: part}} FOR part IN string_split(run, ',')] AS pieces
    FROM (SELECT src_row, unnest(string_split(conditions, '|')) AS run FROM {{export_cells}})
), neighbours AS (SELECT src_row, unnest(pieces) AS piece, unnest(pieces[2:]) AS following FROM runs), problems AS (
    SELECT src_row, 'too_short' AS problem, {{lower: piece}} AS phrase FROM neighbours WHERE length(piece) IN (1, 2)
    UNION
    SELECT src_row, 'broken_term', term
        FROM neighbours JOIN condition_terms ON term = {{lower: piece}} || ', ' || {{lower: following}}
)
SELECT problem, phrase, count(*) AS number_of_rows, min(src_row) AS first_src_row FROM problems GROUP BY ALL
