-- Aggregate: the mean of the whole numbers $1 to one place, rounded half away from zero.
(sign(sum($1)) * ((20 * abs(sum($1)) + count($1)) // nullif(2 * count($1), 0)))::DOUBLE / 10
