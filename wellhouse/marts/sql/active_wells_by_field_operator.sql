SELECT snapshot_date, field_code, operator_code, count(DISTINCT well_id) AS wells,
    count(DISTINCT well_id) FILTER (mode_desc IN ('FLOWING', 'PUMPING')) AS active_wells
FROM well_snapshots
GROUP BY snapshot_date, field_code, operator_code
