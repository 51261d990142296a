SELECT run_date, date_trunc('hour', landed_at) AS window_start, count(*) AS landed_rows,
    count(*) FILTER (reject_reason IS NULL) AS clean_rows,
    count(*) FILTER (reject_reason <> 'OTHER') AS rejected_rows,
    count(*) FILTER (reject_reason = 'OTHER') AS unrouted_rows,
    (landed_rows - clean_rows) * 100 > landed_rows * 2 AS is_alert
FROM {{ cleansing/judged_wells }}
GROUP BY run_date, window_start
