WITH sources AS (
    SELECT study_key, src_row, trials_raw.start_date AS source_text, keyed.start_date IS NULL AS missing,
        {{readable_date: keyed.start_date}} AS found
    FROM {{keyed_rows}} keyed JOIN trials_raw USING (src_row) WHERE src_row = kept_src_row
)
SELECT study_key,
    CASE WHEN src_row IS NULL THEN 'not_in_export' WHEN missing THEN 'missing_in_source'
        WHEN found IS NOT NULL THEN 'lost_in_load' ELSE 'unreadable' END AS cause,
    src_row, source_text, found AS start_date,
    if(found IS NULL, NULL, ['year', 'month', 'day'][len(string_split(source_text, '-'))]) AS date_precision
FROM studies LEFT JOIN sources USING (study_key) WHERE studies.start_date IS NULL
