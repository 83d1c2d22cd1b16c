"""DuckDB reference SQL for cross-checking the columns of the named queries that have an exact definition."""

LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS file, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT file, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split
), labelled AS (
    SELECT file, place, CASE
        WHEN [word, lead(word) OVER text] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM placed WINDOW text AS (PARTITION BY file ORDER BY place)
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (file)
GROUP BY file
"""

WORD_UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT file, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out, unnest(list_append(
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'),
        'the end')) AS token
    FROM (SELECT row_number() OVER () AS file, * FROM documents)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS n_training, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, n_training AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (n_training + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY file, doc_id, held_out, n_training
"""

INFILLING_DIGESTS_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
        [('0x' || sha256('42:' || doc_id)[start:start + 7])::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), cut AS (
    SELECT doc_id, text, len(tokens) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        array_to_string(tokens[1:cuts[1]], '') AS prefix, array_to_string(tokens[cuts[1] + 1:cuts[2]], '') AS middle,
        array_to_string(tokens[cuts[2] + 1:n], '') AS suffix,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM split
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle) ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
"""

IMPORTANCE_RANKS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS file, *
    FROM (SELECT true AS in_corpus, doc_id, text FROM documents UNION ALL SELECT false, NULL, text FROM benchmark)
), words AS (
    SELECT file, in_corpus, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), features AS (
    FROM words JOIN (SELECT word, crc32(word) % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)) USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (
        SELECT bucket, count_if(in_corpus)::DOUBLE AS s, count_if(NOT in_corpus)::DOUBLE AS t FROM features GROUP BY 1
    )
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / n_features), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[1:8])::BIGINT + 0.5) / 2 ** 32)))::BIGINT
            AS score
    FROM texts LEFT JOIN features USING (file, in_corpus) LEFT JOIN gains USING (bucket)
    WHERE in_corpus GROUP BY file, doc_id
)
SELECT doc_id, n_features, weight, score, if(place <= eligible // 10, place, NULL) AS rank
FROM (
    SELECT *, count_if(n_features >= 20) OVER () AS eligible,
        row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place
    FROM scored
)
"""

RECORD_TYPES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS revisits, first(page_id) OVER equal AS original
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM ranked
"""

BASIC_QUALITY_METRICS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS file, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), runs AS (
    SELECT file, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text || ' '
        || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS run
    FROM (SELECT file, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW text AS (PARTITION BY file ORDER BY place)
), covered AS (
    SELECT file, unnest(range(place, place + 5)) AS place
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY file, run) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT file, count(DISTINCT place) AS repeated FROM covered GROUP BY file) USING (file)
"""
