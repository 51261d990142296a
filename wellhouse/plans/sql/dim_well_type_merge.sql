-- New keys are null.
WITH seen AS MATERIALIZED (
    SELECT *, [ifnull(fluid_desc, ''), ifnull(mode_desc, ''), ifnull(type_desc, ''), ifnull(structure_desc, '')] AS kind
    FROM (
        SELECT well_type_sk, fluid_desc, mode_desc, type_desc, structure_desc, NULL::DATE AS added_on
        FROM dim_well_type
        UNION ALL
        SELECT DISTINCT NULL, fluid_desc, mode_desc, type_desc, structure_desc, run_date
        FROM {{ cleansing/clean_wells }}
    )
)
SELECT * EXCLUDE (kind)
FROM seen s
WHERE added_on IS NULL
    OR NOT EXISTS (FROM seen e WHERE e.kind = s.kind AND (e.added_on IS NULL OR e.added_on < s.added_on))
