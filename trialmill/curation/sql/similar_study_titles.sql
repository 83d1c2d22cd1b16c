WITH worded AS MATERIALIZED (
    SELECT study_key, org_name,
        list_distinct(regexp_extract_all({{lower: concat_ws(' ', brief_title, full_title)}}, '[\pL\p{Nd}]+')) AS words
    FROM studies
), pairs AS (
    SELECT a.study_key AS study_key_a, b.study_key AS study_key_b, len(list_intersect(a.words, b.words)) AS shared,
        len(a.words) + len(b.words) - shared AS either
    FROM worded a JOIN worded b ON a.org_name = b.org_name AND a.study_key < b.study_key
)
SELECT study_key_a, study_key_b, shared / either AS similarity FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * either
