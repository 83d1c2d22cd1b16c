WITH judged AS (
    SELECT id, condition_name,
        CASE WHEN outcome IS NULL THEN 'unknown' WHEN hops = 0 THEN 'valid'
            WHEN hops > 0 THEN 'corrected' ELSE 'unresolved' END AS verdict,
        coalesce(final_term, {{fold: condition_name}}) AS standard_name
    FROM conditions LEFT JOIN {{resolve_term_chains}} ON term = {{fold: condition_name}}
)
SELECT *, (SELECT count(*) FROM study_conditions WHERE condition_id = j.id) AS studies_before, (
    SELECT count(DISTINCT study_key) FROM study_conditions JOIN judged same ON same.id = condition_id
    WHERE same.standard_name = j.standard_name
) AS studies_after
FROM judged j
