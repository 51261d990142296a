SELECT well_stat_code, count(*) AS wells, count(*) / sum(count(*)) OVER () AS well_share,
    avg(well_total_depth) AS avg_well_depth, max(well_total_depth) AS max_well_depth
FROM {{ marts/current_wells }}
GROUP BY well_stat_code
