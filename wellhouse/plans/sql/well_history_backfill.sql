WITH marked AS (
    SELECT *, [ifnull(operator_code, ''), ifnull(mode_desc, '')] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY well_id ORDER BY snapshot_date) AS is_start
    FROM {{ marts/snapshot_states }}
), versions AS (
    SELECT well_id, version_no,
        first(operator_code ORDER BY snapshot_date) AS operator_code,
        first(mode_desc ORDER BY snapshot_date) AS mode_desc,
        min(snapshot_date) AS effective_from, count(*) AS snapshots_seen
    FROM (
        SELECT *, (sum(is_start::INTEGER) OVER (PARTITION BY well_id ORDER BY snapshot_date))::INTEGER AS version_no
        FROM marked
    )
    GROUP BY well_id, version_no
)
SELECT v.* EXCLUDE (snapshots_seen), coalesce(n.effective_from, DATE '9999-12-31') AS effective_to,
    n.well_id IS NULL AS is_current, v.snapshots_seen
FROM versions v LEFT JOIN versions n ON n.well_id = v.well_id AND n.version_no = v.version_no + 1
