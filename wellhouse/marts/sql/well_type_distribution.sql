WITH counts AS (
    SELECT run_date, fluid_desc, mode_desc, type_desc, structure_desc, count(DISTINCT well_id) AS wells
    FROM (SELECT run_date, well_id, nullif(COLUMNS('.*_desc'), '') AS '\0' FROM {{ cleansing/clean_wells }})
    GROUP BY ALL
)
SELECT * EXCLUDE (wells), (
    SELECT min(well_type_sk) FROM dim_well_type d
    WHERE [ifnull(d.fluid_desc, ''), ifnull(d.mode_desc, ''), ifnull(d.type_desc, ''), ifnull(d.structure_desc, '')]
        = [ifnull(c.fluid_desc, ''), ifnull(c.mode_desc, ''), ifnull(c.type_desc, ''), ifnull(c.structure_desc, '')]
) AS well_type_sk, wells
FROM counts c
