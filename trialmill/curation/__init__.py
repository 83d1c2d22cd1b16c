"""Data curation: duplicate registrations, condition terms, sponsor names and registry matching."""
