WITH states AS (
    SELECT DISTINCT study_key, changed_at, change_id, if(change_type = 'DELETE', 'DELETED', overall_status) AS state
    FROM study_changes WHERE {{is_valid_change}}
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY study_key ORDER BY changed_at, change_id) AS place,
        place - row_number() OVER (PARTITION BY study_key, state ORDER BY changed_at, change_id) AS island
    FROM states
)
SELECT study_key, (row_number() OVER periods)::INTEGER AS period_no, state, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER periods AS valid_to, count(*) AS changes
FROM islands GROUP BY study_key, state, island WINDOW periods AS (PARTITION BY study_key ORDER BY min(place))
