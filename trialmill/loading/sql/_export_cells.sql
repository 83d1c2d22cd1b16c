-- The export under warehouse names, with missing cells as null.
SELECT src_row, {{present: brief_title}} AS brief_title, {{present: full_title}} AS full_title,
    {{present: organization_full_name}} AS org_name, {{present: organization_class}} AS org_class,
    {{present: responsible_party}} AS responsible_party, {{present: overall_status}} AS overall_status,
    {{present: study_type}} AS study_type, if(phases = 'NA', phases, {{present: phases}}) AS phase,
    {{present: start_date}} AS start_date, {{present: standard_age}} AS standard_age,
    {{present: primary_purpose}} AS primary_purpose, {{present: conditions}} AS conditions
FROM trials_raw
