WITH versions AS (
    SELECT 'dim_operator' AS dimension_name, [operator_code, licensee_code] AS state, effective_from, effective_to
    FROM dim_operator
    UNION ALL
    SELECT 'dim_well', [coalesce(v, '') FOR v IN [well_id, operator_code, well_stat_code, mode_desc]],
        effective_from, effective_to
    FROM dim_well
), edges AS (
    SELECT dimension_name, effective_from AS load_date, true AS opens, EXISTS (
        FROM versions e
        WHERE e.dimension_name = v.dimension_name AND e.state IS NOT DISTINCT FROM v.state
            AND e.effective_from < v.effective_from AND coalesce(e.effective_to >= v.effective_from, true)
    ) AS is_needless
    FROM versions v
    UNION ALL
    SELECT dimension_name, effective_to, false, false FROM versions
)
SELECT dimension_name, load_date, count(*) FILTER (opens) AS opened_versions,
    count(*) FILTER (NOT opens) AS expired_versions, count(*) FILTER (is_needless) AS needless_versions,
    needless_versions / nullif(opened_versions, 0) AS needless_share
FROM edges
WHERE load_date < DATE '9999-12-31'
GROUP BY dimension_name, load_date
