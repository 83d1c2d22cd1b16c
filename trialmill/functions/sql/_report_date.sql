-- The day that the named queries report for.
DATE '2026-02-19'
