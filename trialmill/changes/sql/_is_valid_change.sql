-- Whether a change may be applied.
change_type = 'DELETE' OR change_type IN ('INSERT', 'UPDATE') AND len({{broken_constraints}}) = 0
