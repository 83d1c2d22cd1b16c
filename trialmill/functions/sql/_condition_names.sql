-- The distinct names in the list $1; an empty list for null.
list_distinct([{{lower: piece}} FOR piece IN
    [{{strip: part}} FOR part IN regexp_split_to_array(coalesce($1, ''), '[,|]')] IF length(piece) >= 3])
