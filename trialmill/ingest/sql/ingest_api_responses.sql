SELECT response_id, entry_no, registry_id,
    entry ->> '$.identification.briefTitle' AS brief_title, entry ->> '$.identification.fullTitle' AS full_title,
    entry ->> '$.identification.organization.fullName' AS org_name,
        entry ->> '$.identification.organization.class' AS org_class,
    overall_status, entry ->> '$.design.studyType' AS study_type,
    list_aggregate(entry ->> '$.design.phases[*]', 'string_agg', ', ') AS phase,
    {{readable_date: (entry ->> '$.status.startDate')}} AS start_date,
    {{readable_date: (entry ->> '$.status.completionDate')}} AS completion_date,
    try_cast(entry ->> '$.design.enrollment' AS INTEGER) AS enrollment,
    list_aggregate(entry ->> '$.conditions[*]', 'string_agg', '|') AS conditions
FROM {{api_entries}}
