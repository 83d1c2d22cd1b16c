-- DuckDB measures edit distance in bytes, so each character in use is first given a one-byte stand-in.
WITH unknown AS (SELECT {{fold: condition_name}} AS text FROM conditions EXCEPT SELECT term FROM condition_terms),
texts AS (SELECT text, false AS is_term FROM unknown UNION ALL SELECT term, true FROM condition_terms
    WHERE replaced_by IS NULL),
alphabet AS (
    SELECT string_agg(letter, '') AS letters, array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS bytes
    FROM (SELECT DISTINCT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM texts)
), coded AS MATERIALIZED (
    SELECT *, translate(text, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS code FROM texts
), close AS (
    SELECT name.text, valid.text AS term, levenshtein(name.code, valid.code)::INTEGER AS edits
    FROM coded name JOIN coded valid ON abs(length(name.code) - length(valid.code)) <= 2
    WHERE valid.is_term AND NOT name.is_term AND edits <= 2
)
SELECT text AS condition_name, count(term) AS candidates, first(term ORDER BY edits, term) AS suggestion,
    min(edits) AS distance
FROM unknown LEFT JOIN close USING (text) GROUP BY text
