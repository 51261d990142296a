WITH wells AS MATERIALIZED {{ cleansing/latest_clean_wells }},
sizes (table_name, total_rows) AS (
    SELECT 'dim_operator', count(DISTINCT (operator_code, licensee_code))
    FROM wells WHERE trim(operator_code, ' ') <> ''
    UNION ALL SELECT 'dim_well', count(*) FROM wells
    UNION ALL SELECT 'dim_licence_status', count(DISTINCT licence_status) FROM wells
    UNION ALL SELECT 'dim_well_type', count(DISTINCT (fluid_desc, mode_desc, type_desc, structure_desc)) FROM wells
    UNION ALL SELECT 'fact_well_snapshot', count(*) FROM wells
    UNION ALL SELECT 'fact_oil_price', count(*)
    FROM {{ cleansing/valid_staged_prices }} WHERE run_date = (SELECT max(run_date) FROM well_extracts)
)
SELECT table_name, (SELECT max(run_date) FROM well_extracts) AS load_date, total_rows, total_rows AS distinct_keys
FROM sizes
