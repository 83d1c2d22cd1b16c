WITH RECURSIVE lists AS (
    SELECT src_row,
        [{{strip: part}} FOR part IN string_split(replace({{present: conditions}}, '|', ',,'), ',')] AS parts
    FROM trials_raw
), candidates AS (
    SELECT src_row, start, pieces, parts[start:start + pieces - 1] AS run
    FROM (SELECT *, generate_subscripts(parts, 1) AS start FROM lists),
        (SELECT 1 AS pieces UNION SELECT len(string_split(term, ','))::INTEGER FROM condition_terms)
    WHERE len(run) = pieces AND NOT list_contains(run, '')
), runs AS (
    SELECT src_row, start, pieces, condition_name, term IS NOT NULL AS in_dictionary,
        in_dictionary OR length(run[1]) >= 3 AS is_name
    FROM (SELECT *, {{lower: array_to_string(run, ', ')}} AS condition_name FROM candidates)
    LEFT JOIN condition_terms ON term = condition_name
    WHERE in_dictionary OR pieces = 1
), inner_places AS (
    SELECT DISTINCT src_row, unnest(range(start + 1, start + pieces)) AS start FROM runs
), covers AS (
    -- Every way from a place that no term runs across to the next such place.
    SELECT src_row, start AS first, start + pieces AS start, [runs] AS chosen
    FROM runs ANTI JOIN inner_places USING (src_row, start)
    UNION ALL
    SELECT src_row, first, start + pieces, list_append(chosen, runs)
    FROM covers JOIN inner_places USING (src_row, start) JOIN runs USING (src_row, start)
), best AS (
    SELECT chosen, [[run.start, -run.pieces] FOR run IN chosen IF run.in_dictionary] AS terms
    FROM covers ANTI JOIN inner_places USING (src_row, start)
    QUALIFY row_number() OVER (
        PARTITION BY src_row, first ORDER BY list_sum([term[2] FOR term IN terms]) NULLS LAST, len(terms), terms
    ) = 1
)
SELECT DISTINCT run.src_row, run.condition_name, run.in_dictionary, run.pieces
FROM (SELECT unnest(chosen) AS run FROM best) WHERE run.is_name
