WITH controls(report, row_count, total) AS (
    SELECT 'studies_by_type_and_phase', count(*), sum(number_of_studies) FROM {{studies_by_type_and_phase}}
    UNION ALL SELECT 'top_conditions', count(*), sum(number_of_studies) FROM {{top_conditions}}
    UNION ALL SELECT 'studies_by_status', count(*), sum(number_of_studies) FROM {{studies_by_status}}
    UNION ALL SELECT 'studies_by_start_year', count(*), sum(number_of_studies) FROM {{studies_by_start_year}}
    UNION ALL SELECT 'top_organizations', count(*), sum(number_of_studies) FROM {{top_organizations}}
    UNION ALL SELECT 'conditions_per_study', count(*), sum(number_of_studies) FROM {{conditions_per_study}}
    UNION ALL SELECT 'oldest_studies', count(*), sum(number_of_conditions) FROM {{oldest_studies}}
    UNION ALL SELECT 'missing_field_profile', count(*), sum(total_studies) FROM {{missing_field_profile}}
    UNION ALL SELECT 'executive_summary', count(*), sum(value) FROM {{executive_summary}}
)
SELECT report, row_count, coalesce(total, 0)::BIGINT AS total FROM controls
