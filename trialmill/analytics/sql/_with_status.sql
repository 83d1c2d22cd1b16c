-- Aggregate: the rows whose status is $1.
count(*) FILTER (overall_status = '$1')
