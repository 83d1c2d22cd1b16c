-- The study constraints that a row breaks, as a list of (column, rule, value, true).
list_filter([
    ('brief_title', 'not_null', brief_title, brief_title IS NULL),
    ('org_name', 'not_null', org_name, org_name IS NULL),
    ('overall_status', 'not_null', overall_status, overall_status IS NULL),
    ('study_type', 'not_null', study_type, study_type IS NULL),
    ('overall_status', 'domain', overall_status, NOT {{is_status: overall_status}}),
    ('responsible_party', 'length', responsible_party, length(rtrim(responsible_party, ' ')) > 100),
    ('org_class', 'length', org_class, length(rtrim(org_class, ' ')) > 50),
    ('overall_status', 'length', overall_status, length(rtrim(overall_status, ' ')) > 50),
    ('study_type', 'length', study_type, length(rtrim(study_type, ' ')) > 50),
    ('phase', 'length', phase, length(rtrim(phase, ' ')) > 50),
    ('primary_purpose', 'length', primary_purpose, length(rtrim(primary_purpose, ' ')) > 50)
], lambda verdict: verdict[4])
