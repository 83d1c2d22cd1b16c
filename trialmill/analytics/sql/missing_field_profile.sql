SELECT count(*) AS total_studies, count(*) - count(nullif(brief_title, '')) AS empty_titles,
    count(*) - count(nullif(org_name, '')) AS empty_orgs, count(*) - count(overall_status) AS empty_statuses,
    count(*) - count(start_date) AS empty_dates, count(*) - count(phase) AS empty_phases,
    {{percentage: count(brief_title || org_name || overall_status || start_date), count(*)}} AS average_completeness
FROM studies
