-- Every study with the number of its links.
SELECT *, (SELECT count(*) FROM study_conditions l WHERE l.study_key = s.study_key) AS links FROM studies s
