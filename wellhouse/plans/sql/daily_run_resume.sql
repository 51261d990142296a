WITH runs AS MATERIALIZED {{ plans/runs }},
last_load AS (FROM {{ plans/gold_merge_all }} WHERE run_date = (SELECT max(run_date) FROM runs)),
current_versions (table_name, current_rows) AS (
    SELECT 'dim_operator', count(*) FROM {{ plans/dim_operator_merge }} WHERE is_current
    UNION ALL
    SELECT 'dim_well', count(*) FROM {{ plans/dim_well_merge }} WHERE is_current
)
SELECT table_name,
    CASE WHEN table_name = 'fact_well_snapshot' THEN (
        SELECT count(*) FROM {{ cleansing/clean_wells }} JOIN runs USING (run_date)
        WHERE run_no = (SELECT count(*) - 1 FROM runs)
    ) ELSE total_rows - inserted_rows END AS rows_at_stop,
    total_rows, current_rows,
    CASE WHEN table_name <> 'fact_oil_price' THEN coalesce(current_rows, total_rows) END AS archived_rows
FROM last_load LEFT JOIN current_versions USING (table_name)
