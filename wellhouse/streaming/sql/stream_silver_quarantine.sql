SELECT DISTINCT j.row_id, j.run_date, uwi_display_format AS well_id,
    if(reject_reason IS NULL, 'silver', 'quarantine') AS destination, reject_reason,
    c.licence_issue_date, c.well_total_depth, landed_at::DATE > j.run_date AS is_late
FROM {{ cleansing/judged_wells }} j
LEFT JOIN (SELECT DISTINCT row_id, licence_issue_date, well_total_depth FROM {{ cleansing/clean_wells }}) c
    USING (row_id)
