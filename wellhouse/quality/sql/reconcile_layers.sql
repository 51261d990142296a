SELECT run_date, count(*) AS bronze_rows,
    count(*) FILTER (reject_reason IS NULL) AS silver_rows,
    count(*) FILTER (reject_reason <> 'OTHER') AS quarantine_rows,
    count(*) FILTER (reject_reason = 'NULL_UWI') AS null_uwi_rows,
    count(*) FILTER (reject_reason = 'INVALID_DATE') AS invalid_date_rows,
    count(*) FILTER (reject_reason = 'NEGATIVE_DEPTH') AS negative_depth_rows,
    bronze_rows - silver_rows - quarantine_rows AS unrouted_rows,
    unrouted_rows = 0 AS is_balanced
FROM {{ cleansing/judged_wells }}
GROUP BY run_date
