WITH views AS (
    WITH well_extracts AS {{ plans/folded_extracts }}, dim_operator AS {{ plans/folded_operators }}
    FROM {{ plans/daily_run }}
), wells AS (
    WITH well_extracts AS {{ plans/folded_extracts }}, dim_well AS {{ plans/folded_wells }}
    SELECT run_no, operator_code, count(*) AS versions FROM {{ plans/well_versions_by_run }} GROUP BY ALL
), operators AS (
    SELECT run_no, operator_key, min(operator_code) AS spelling, count(DISTINCT licensee_key) AS licensee_count
    FROM {{ plans/caseless_operator_versions_by_run }}
    WHERE is_current
    GROUP BY ALL
)
SELECT v.* REPLACE (o.spelling AS operator_code), o.licensee_count,
    CASE WHEN o.spelling IS NOT NULL THEN coalesce(w.versions, 0) END AS well_versions
FROM views v
JOIN {{ plans/runs }} r ON r.run_date = v.snapshot_date
LEFT JOIN operators o ON o.run_no = r.run_no AND o.operator_key = v.operator_code
LEFT JOIN wells w ON w.run_no = r.run_no AND w.operator_code = v.operator_code
