-- The day that the text $1 names, or null.
list_filter(
    [CASE WHEN regexp_full_match($1, '[0-9]{4}(-[0-9]{1,2}){0,2}')
        THEN try_strptime($1, ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE END],
    lambda d: d BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
)[1]
