WITH RECURSIVE titles AS (
    SELECT study_key, {{fold: org_name}} AS org, unnest([1, 2]) AS kind,
        unnest([{{fold: brief_title}}, {{fold: full_title}}]) AS title
    FROM studies
), links AS (
    SELECT DISTINCT a.study_key AS here, b.study_key AS there FROM titles a JOIN titles b USING (org, kind, title)
    WHERE org <> '' AND title <> ''
), reach(study_key, other) AS (
    SELECT study_key, study_key FROM studies
    UNION
    SELECT study_key, there FROM reach JOIN links ON here = other
)
SELECT study_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY study_key
