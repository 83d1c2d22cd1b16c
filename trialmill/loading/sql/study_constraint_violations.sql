SELECT src_row, broken[1] AS column_name, broken[2] AS rule, broken[3] AS value
FROM (SELECT src_row, unnest({{broken_constraints}}) AS broken FROM {{export_cells}})
