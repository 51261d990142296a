-- Without the load time.
SELECT row_id, run_date, uwi_display_format AS well_id, well_name, license_no AS licence_number, licence_status,
    license_issue_date AS licence_issue_date, operator_code, well_total_depth, reject_reason
FROM {{ cleansing/judged_wells }}
WHERE reject_reason <> 'OTHER'
