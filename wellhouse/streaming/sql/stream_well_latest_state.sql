SELECT well_id, min(run_date) OVER (PARTITION BY well_id) AS first_run_date, run_date AS last_run_date, row_id,
    operator_code, licensee_code, well_stat_code, mode_desc, well_total_depth
FROM {{ cleansing/clean_wells }}
QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY run_date DESC, row_id DESC) = 1
