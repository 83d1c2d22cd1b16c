-- Whether $1 is a status that the warehouse accepts.
$1 IN (
    'RECRUITING', 'NOT_YET_RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION', 'COMPLETED', 'SUSPENDED',
    'TERMINATED', 'WITHDRAWN', 'UNKNOWN', 'APPROVED_FOR_MARKETING', 'WITHHELD', 'AVAILABLE', 'NO_LONGER_AVAILABLE',
    'TEMPORARILY_NOT_AVAILABLE'
)
