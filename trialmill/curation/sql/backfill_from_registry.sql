WITH records AS (
    SELECT *, nullif({{fold: brief_title}}, '') AS title, nullif({{fold: org_name}}, '') AS org FROM {{latest_records}}
), matched AS (
    SELECT s.study_key, s.start_date, s.enrollment, count(r.record_id) AS candidates,
        if(candidates = 1, first(r), NULL) AS record
    FROM studies s LEFT JOIN records r
        ON title = {{fold: s.brief_title}} AND org = {{fold: s.org_name}} AND coalesce(s.start_date = r.start_date,
            true)
    GROUP BY 1, 2, 3
)
SELECT study_key, candidates, record.registry_id, coalesce(start_date, record.start_date) AS start_date,
    record.completion_date, coalesce(enrollment, record.enrollment) AS enrollment
FROM matched
