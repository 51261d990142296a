SELECT * EXCLUDE (landed_at) FROM well_extracts
