SELECT * EXCLUDE created_at FROM studies
