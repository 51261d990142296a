SELECT run_date, well_id, row_id, well_name, operator_code, licensee_code, well_stat_code, mode_desc, well_total_depth,
    count(*) OVER well - 1 AS rows_dropped,
    count(DISTINCT [ifnull(operator_code, ''), ifnull(well_stat_code, ''), ifnull(mode_desc, '')])
        OVER well > 1 AS has_conflict
FROM {{ cleansing/clean_wells }}
WINDOW well AS (PARTITION BY run_date, well_id)
QUALIFY row_number() OVER (well ORDER BY row_id DESC) = 1
