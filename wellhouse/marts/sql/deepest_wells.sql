SELECT (row_number() OVER (ORDER BY well_total_depth DESC, well_id))::INTEGER AS depth_rank,
    well_id, well_name, field_code, operator_code, well_total_depth
FROM {{ marts/current_wells }}
WHERE well_total_depth IS NOT NULL
QUALIFY depth_rank <= 100
