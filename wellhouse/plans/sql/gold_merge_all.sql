WITH runs AS MATERIALIZED {{ plans/runs }},
versions AS MATERIALIZED (
    SELECT 'dim_operator' AS table_name, run_no, is_current FROM {{ plans/operator_versions_by_run }}
    UNION ALL
    SELECT 'dim_well', run_no, is_current FROM {{ plans/well_versions_by_run }}
), touches (table_name, run_date, is_first) AS MATERIALIZED (
    SELECT 'dim_licence_status', added_on, true FROM {{ plans/dim_licence_status_merge }}
    UNION ALL
    SELECT 'dim_well_type', added_on, true FROM {{ plans/dim_well_type_merge }}
    UNION ALL
    SELECT 'fact_well_snapshot', run_date, true FROM {{ cleansing/clean_wells }}
    UNION ALL
    SELECT 'fact_oil_price', run_date,
        row_number() OVER (PARTITION BY series_code, price_date ORDER BY run_date NULLS FIRST) = 1
    FROM (FROM fact_oil_price UNION ALL BY NAME FROM {{ cleansing/valid_staged_prices }})
)
SELECT r.run_date, r.table_name,
    count(*) FILTER (v.run_no = r.run_no) - count(*) FILTER (v.run_no = r.run_no - 1) AS inserted_rows,
    count(*) FILTER (v.run_no = r.run_no AND NOT is_current)
        - count(*) FILTER (v.run_no = r.run_no - 1 AND NOT is_current) AS updated_rows,
    count(*) FILTER (v.run_no = r.run_no) AS total_rows
FROM (SELECT *, unnest(['dim_operator', 'dim_well']) AS table_name FROM runs) r
LEFT JOIN versions v USING (table_name)
GROUP BY r.run_date, r.table_name
UNION ALL
SELECT r.run_date, r.table_name,
    count(*) FILTER (t.run_date = r.run_date AND is_first),
    count(*) FILTER (t.run_date = r.run_date AND NOT is_first),
    count(*) FILTER (is_first AND if(
        r.table_name = 'fact_well_snapshot', t.run_date = r.run_date, t.run_date IS NULL OR t.run_date <= r.run_date
    ))
FROM (
    SELECT *, unnest(['dim_licence_status', 'dim_well_type', 'fact_oil_price', 'fact_well_snapshot']) AS table_name
    FROM runs
) r
LEFT JOIN touches t USING (table_name)
GROUP BY r.run_date, r.table_name
