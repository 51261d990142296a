-- A version is archived if a run made it, or if it was stored and is still current after the first run.
WITH last_run AS MATERIALIZED (SELECT count(*) AS run_no, max(run_date) AS run_date FROM {{ plans/runs }}),
versions AS MATERIALIZED (
    SELECT 'dim_operator' AS table_name, run_no, operator_sk AS stored_key, is_current
    FROM {{ plans/operator_versions_by_run }}
    UNION ALL
    SELECT 'dim_well', run_no, well_sk, is_current FROM {{ plans/well_versions_by_run }}
), compared (table_name, is_original, is_restored, is_expired) AS (
    SELECT table_name, true, stored_key IS NULL OR EXISTS (
        FROM versions a
        WHERE a.table_name = v.table_name AND a.stored_key = v.stored_key AND a.run_no = 1 AND a.is_current
    ), NOT is_current
    FROM versions v JOIN last_run USING (run_no)
    UNION ALL
    SELECT 'dim_licence_status', true, (SELECT run_no > 0 FROM last_run), false
    FROM {{ plans/dim_licence_status_merge }}
    UNION ALL
    SELECT 'dim_well_type', true, (SELECT run_no > 0 FROM last_run), false FROM {{ plans/dim_well_type_merge }}
    UNION ALL
    SELECT 'fact_well_snapshot', true, true, false FROM {{ cleansing/clean_wells }} JOIN last_run USING (run_date)
    UNION ALL
    SELECT 'fact_oil_price', f.price_date IS NOT NULL, l.price_date IS NOT NULL, false
    FROM {{ plans/price_upsert }} f
    FULL JOIN (SELECT DISTINCT series_code, price_date FROM {{ plans/price_gold_lake }} WHERE price_date IS NOT NULL) l
        ON l.series_code = f.series_code AND l.price_date = f.price_date
)
SELECT table_name, count(*) FILTER (is_restored) AS restored_rows,
    CASE WHEN table_name IN ('dim_operator', 'dim_well') THEN count(*) FILTER (is_restored AND is_expired) END
        AS expired_rows,
    count(*) FILTER (NOT is_restored) AS lost_rows, count(*) FILTER (NOT is_original) AS extra_rows
FROM (
    SELECT unnest(
        ['dim_operator', 'dim_well', 'dim_licence_status', 'dim_well_type', 'fact_oil_price', 'fact_well_snapshot']
    ) AS table_name
)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
