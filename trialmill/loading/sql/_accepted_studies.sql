-- The studies that a load accepts, with the list of their condition names.
SELECT *, {{condition_names: conditions}} AS names FROM (
    SELECT * REPLACE ({{recoded: overall_status}} AS overall_status, {{readable_date: start_date}} AS start_date)
    FROM {{keyed_rows}} WHERE src_row = kept_src_row
) WHERE len({{broken_constraints}}) = 0
