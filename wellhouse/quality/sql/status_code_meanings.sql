WITH meanings AS (
    SELECT well_stat_code, nullif(fluid_desc, '') AS fluid_desc, nullif(mode_desc, '') AS mode_desc,
        nullif(type_desc, '') AS type_desc, nullif(structure_desc, '') AS structure_desc, count(*) AS well_rows
    FROM {{ cleansing/clean_wells }}
    WHERE trim(well_stat_code, ' ') <> ''
    GROUP BY ALL
)
SELECT *, well_rows / sum(well_rows) OVER (PARTITION BY well_stat_code) AS code_share, code_share <= 0.5 AS is_suspect
FROM meanings
