-- New keys are null.
SELECT * EXCLUDE (run_no)
FROM {{ plans/well_versions_by_run }}
WHERE run_no = (SELECT count(*) FROM {{ plans/runs }})
