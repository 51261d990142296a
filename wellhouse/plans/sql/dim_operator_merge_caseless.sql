-- New keys are null.
SELECT * EXCLUDE (run_no, operator_key, licensee_key)
FROM {{ plans/caseless_operator_versions_by_run }}
WHERE run_no = (SELECT count(*) FROM {{ plans/runs }})
