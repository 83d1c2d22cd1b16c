SELECT unnest([
        'Total Studies', 'Completed Studies', 'Studies Recruiting', 'Unique Conditions',
        'Studies with No Assigned Conditions', 'Participating Organizations', 'Studies with Future Dates (Anomaly)'
    ]) AS metric,
    unnest([
        count(*), {{with_status: COMPLETED}}, {{with_status: RECRUITING}}, (SELECT count(DISTINCT id) FROM conditions),
        count(*) FILTER (links = 0), count(DISTINCT org_name), count(*) FILTER (start_date > {{report_date}})
    ]) AS value
FROM {{counted_studies}}
