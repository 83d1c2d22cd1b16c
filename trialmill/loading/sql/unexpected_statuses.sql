SELECT overall_status, count(*) AS number_of_rows, overall_status IS NOT DISTINCT FROM 'AVAILABLE' AS table_accepts
FROM {{keyed_rows}} WHERE src_row = kept_src_row AND (table_accepts OR {{is_status: overall_status}} IS NOT TRUE)
GROUP BY overall_status
