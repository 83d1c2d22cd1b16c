WITH RECURSIVE ending(term, final_term, hops) AS (
    SELECT term, if(replaced_by IS NULL, term, NULL), if(replaced_by IS NULL, 0, NULL) FROM condition_terms
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT term FROM condition_terms)
    UNION ALL
    SELECT earlier.term, final_term, hops + 1
        FROM ending JOIN condition_terms earlier ON earlier.replaced_by = ending.term
)
SELECT term,
    CASE WHEN ending.term IS NULL THEN 'loop' WHEN hops IS NULL THEN 'dead_end'
        WHEN hops = 0 THEN 'valid' ELSE 'resolved' END AS outcome,
    final_term, hops
FROM condition_terms LEFT JOIN ending USING (term)
