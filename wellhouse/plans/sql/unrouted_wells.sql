SELECT row_id, run_date, uwi_display_format AS well_id, license_issue_date AS licence_issue_date, well_total_depth,
    license_issue_date IS NULL AS date_missing, depth IS NULL AS depth_unreadable, reject_reason
FROM {{ cleansing/judged_wells }}
WHERE reject_reason = 'OTHER'
