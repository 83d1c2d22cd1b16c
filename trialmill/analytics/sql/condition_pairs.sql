WITH named AS (SELECT study_key, condition_name, count(*) OVER (PARTITION BY condition_name) AS n
    FROM {{named_studies}})
SELECT a.condition_name AS condition_a, b.condition_name AS condition_b, count(*) AS together, a.n AS studies_a,
    b.n AS studies_b, count(*) * (SELECT count(*) FROM studies) / (a.n * b.n) AS lift
FROM named a JOIN named b ON a.study_key = b.study_key AND a.condition_name < b.condition_name
GROUP BY 1, 2, a.n, b.n HAVING count(*) >= 2
