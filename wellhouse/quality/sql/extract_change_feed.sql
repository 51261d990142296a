WITH wells AS MATERIALIZED {{ quality/dedupe_wells }},
steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT run_date FROM well_extracts)
    QUALIFY previous_run_date IS NOT NULL
), earlier AS (
    SELECT s.*, w.* EXCLUDE (run_date) FROM steps s JOIN wells w ON w.run_date = s.previous_run_date
), later AS (
    FROM steps JOIN wells USING (run_date)
)
SELECT run_date, well_id, previous_run_date,
    CASE
        WHEN e.row_id IS NULL THEN 'added'
        WHEN l.row_id IS NULL THEN 'removed'
        WHEN [ifnull(e.operator_code, ''), ifnull(e.well_stat_code, ''), ifnull(e.mode_desc, '')]
            <> [ifnull(l.operator_code, ''), ifnull(l.well_stat_code, ''), ifnull(l.mode_desc, '')] THEN 'changed'
    END AS change_type,
    e.operator_code AS old_operator_code, l.operator_code AS new_operator_code,
    e.well_stat_code AS old_well_stat_code, l.well_stat_code AS new_well_stat_code,
    e.mode_desc AS old_mode_desc, l.mode_desc AS new_mode_desc
FROM earlier e FULL JOIN later l USING (run_date, previous_run_date, well_id)
WHERE change_type IS NOT NULL
