WITH widths (column_name, max_length) AS (
    VALUES ('well_id', 30), ('well_key_id', 20), ('well_name', 50), ('field_code', 10), ('pool_code', 10),
        ('licence_number', 15), ('licence_status', 20), ('licensee_code', 10), ('operator_code', 10),
        ('well_stat_code', 15), ('fluid_desc', 25), ('mode_desc', 25), ('type_desc', 25), ('structure_desc', 25)
), texts AS (
    UNPIVOT (SELECT *, well_id AS of_well FROM {{ cleansing/clean_wells }})
    ON COLUMNS('^well_(id|key_id|name)$|_code$|_desc$|^licence_(number|status)$')
    INTO NAME column_name VALUE content
)
SELECT DISTINCT row_id, column_name, run_date, of_well AS well_id, length(content)::INTEGER AS actual_length, max_length
FROM texts JOIN widths USING (column_name)
WHERE length(content) > max_length
