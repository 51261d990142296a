SELECT run_date, column_name, count(*) AS row_count,
    count(*) FILTER (content IS NULL) AS null_count,
    count(*) FILTER (trim(content, ' ') = '') AS blank_count,
    count(*) FILTER (rtrim(content, ' ') = 'N/A') AS marker_count,
    count(DISTINCT content) AS distinct_count,
    max(length(content))::INTEGER AS max_length
FROM well_extracts UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (row_id, run_date, landed_at))))
GROUP BY run_date, column_name
