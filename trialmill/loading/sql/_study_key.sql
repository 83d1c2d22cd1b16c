-- The key of a row of export cells, with $1 in the organisation's place.
left(md5(array_to_string([coalesce(part, 'nan') FOR part IN [brief_title, full_title, $1, start_date]], '|')), 16)
