SELECT snapshot_date, field_code, fluid_desc, licence_status,
    grouping(field_code) = 1 AS all_fields,
    grouping(fluid_desc) = 1 AS all_fluids,
    grouping(licence_status) = 1 AS all_statuses,
    count(*) AS well_rows, count(DISTINCT well_id) AS wells, avg(well_total_depth) AS avg_well_depth
FROM well_snapshots
GROUP BY snapshot_date, CUBE (field_code, fluid_desc, licence_status)
