-- Unicode lower-casing. DuckDB's own leaves out the two special cases: dotted capital I and final sigma.
lower(regexp_replace(replace($1, chr(304), 'i' || chr(775)), '([\p{Lu}\p{Ll}])\x{3a3}($|\PL)', '\1' || chr(962) || '\2',
    'g'))
