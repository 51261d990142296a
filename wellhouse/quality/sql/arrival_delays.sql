SELECT run_date, greatest(landed_at::DATE - run_date, 0) AS days_late,
       count(DISTINCT row_id) AS new_rows, count(*) - new_rows AS redelivered_rows,
       sum(new_rows) OVER (PARTITION BY run_date ORDER BY days_late)
           / sum(new_rows) OVER (PARTITION BY run_date) AS complete_share
FROM well_extracts
GROUP BY run_date, days_late
