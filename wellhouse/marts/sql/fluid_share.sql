SELECT snapshot_date, if(trim(fluid_desc, ' ') <> '', fluid_desc, 'Blank') AS fluid, count(*) AS well_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS row_share
FROM well_snapshots
GROUP BY snapshot_date, fluid
