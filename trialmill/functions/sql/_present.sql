-- $1, or null if it is a missing-value token.
CASE WHEN $1 NOT IN (
    '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN $1 END
