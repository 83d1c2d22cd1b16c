-- For $1 = part, whole: the percentage to two places, rounded half up in whole-number arithmetic.
((20000 * [$1][1]::HUGEINT + [$1][2]) // nullif(2 * [$1][2], 0))::DOUBLE / 100
