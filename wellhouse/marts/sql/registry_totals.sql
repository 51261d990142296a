SELECT snapshot_date, count(*) AS well_rows, count(DISTINCT well_id) AS wells,
    count(DISTINCT operator_code) FILTER (trim(operator_code, ' ') <> '') AS operators,
    count(DISTINCT field_code) FILTER (trim(field_code, ' ') <> '') AS field_count,
    avg(well_total_depth) AS avg_well_depth
FROM well_snapshots
GROUP BY snapshot_date
