-- $1 without white space of any kind at its ends.
regexp_replace($1, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
