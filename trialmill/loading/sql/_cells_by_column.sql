-- One row per export cell, as written and with missing as null; and one row without src_row per column.
SELECT *, if(column_name = 'phases' AND written = 'NA', written, {{present: written}}) AS value
FROM (SELECT * FROM trials_raw UNION ALL BY NAME SELECT NULL AS src_row)
UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE src_row)))
