-- The status that $1 is stored as.
CASE $1 WHEN 'ENROLLING_BY_INVITATION' THEN 'RECRUITING' WHEN 'WITHHELD' THEN 'UNKNOWN'
    WHEN 'TEMPORARILY_NOT_AVAILABLE' THEN 'SUSPENDED' WHEN 'AVAILABLE' THEN 'APPROVED_FOR_MARKETING' ELSE $1 END
