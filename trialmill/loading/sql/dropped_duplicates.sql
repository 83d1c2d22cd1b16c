WITH keyed AS (
    SELECT *, {{condition_names: conditions}} AS names, MAP {
        'brief_title': brief_title, 'conditions': conditions, 'full_title': full_title, 'organization_class': org_class,
        'organization_full_name': org_name, 'overall_status': overall_status, 'phases': phase,
            'primary_purpose': primary_purpose,
        'responsible_party': responsible_party, 'standard_age': standard_age, 'start_date': start_date,
            'study_type': study_type
    } AS cells
    FROM {{keyed_rows}}
)
SELECT d.src_row, d.study_key, d.kept_src_row,
    nullif(array_to_string([c FOR c IN map_keys(d.cells) IF d.cells[c] IS DISTINCT FROM k.cells[c]], ','), '')
        AS differing_columns,
    len([name FOR name IN d.names IF NOT list_contains(k.names, name)]) AS lost_conditions
FROM keyed d JOIN keyed k ON k.src_row = d.kept_src_row WHERE d.src_row <> k.src_row
