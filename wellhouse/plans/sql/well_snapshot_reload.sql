-- Without the keys.
SELECT run_date AS snapshot_date, well_id, operator_code, licence_status, fluid_desc, mode_desc, field_code,
    well_total_depth
FROM {{ cleansing/latest_clean_wells }}
