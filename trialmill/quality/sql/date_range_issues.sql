SELECT * FROM (
    SELECT record_id, unnest([
        if(completion_date < start_date, 'end_before_start', NULL),
        if(overall_status = 'COMPLETED' AND completion_date IS NULL, 'completed_without_end', NULL),
        if(start_date > {{report_date}}, 'future_start', NULL)
    ]) AS issue, registry_id, start_date, completion_date
    FROM registry_trials
) WHERE issue IS NOT NULL
