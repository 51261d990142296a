-- The clean rows of the latest run.
SELECT * FROM {{ cleansing/clean_wells }} WHERE run_date = (SELECT max(run_date) FROM well_extracts)
