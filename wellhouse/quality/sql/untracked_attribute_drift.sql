WITH staged AS (
    FROM {{ cleansing/latest_clean_wells }} QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY row_id DESC) = 1
), compared AS (
    SELECT d.well_sk,
        unnest(['well_name', 'field_code', 'licensee_code', 'fluid_desc', 'well_total_depth']) AS column_name,
        well_id,
        unnest([d.well_name, d.field_code, d.licensee_code, d.fluid_desc, d.well_total_depth::TEXT]) AS stored_value,
        unnest([s.well_name, s.field_code, s.licensee_code, s.fluid_desc, s.well_total_depth::TEXT]) AS staged_value
    FROM dim_well d JOIN staged s USING (well_id)
    WHERE d.is_current AND [ifnull(d.operator_code, ''), ifnull(d.well_stat_code, ''), ifnull(d.mode_desc, '')]
        = [ifnull(s.operator_code, ''), ifnull(s.well_stat_code, ''), ifnull(s.mode_desc, '')]
)
SELECT * FROM compared WHERE ifnull(stored_value, '') <> ifnull(staged_value, '')
