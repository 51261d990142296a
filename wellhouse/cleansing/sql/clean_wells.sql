-- The clean registry rows, typed. The raw date texts come along as raw_dates.
SELECT row_id, run_date,
    uwi_display_format AS well_id,
    key_list_of_wells AS well_key_id,
    trim(well_name, ' ') AS well_name,
    field_code, pool_code,
    license_no AS licence_number,
    licence_status,
    dates[1] AS licence_issue_date,
    licensee_code, operator_code,
    dates[2] AS fin_drl_date,
    depth AS well_total_depth,
    well_stat_code,
    dates[3] AS well_stat_date,
    descriptions[1] AS fluid_desc,
    descriptions[2] AS mode_desc,
    descriptions[3] AS type_desc,
    descriptions[4] AS structure_desc,
    'BATCH_' || run_date AS batch_id,
    raw_dates
FROM (
    SELECT *,
        [license_issue_date, fin_drl_date, well_stat_date] AS raw_dates,
        [
            CASE WHEN regexp_full_match(d, ' *[0-9]{8} *') AND trim(d) >= '0001'
                THEN try_strptime(trim(d), '%Y%m%d')::DATE
            END
            FOR d IN raw_dates
        ] AS dates,
        [
            CASE WHEN rtrim(d, ' ') <> 'N/A' THEN trim(d, ' ') END
            FOR d IN [fluid_short_desc, mode_short_desc, type_short_desc, structure_short_desc]
        ] AS descriptions
    FROM {{ cleansing/judged_wells }}
    WHERE reject_reason IS NULL
)
