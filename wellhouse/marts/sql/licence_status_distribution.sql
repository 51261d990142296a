WITH counts AS (
    SELECT snapshot_date, d.licence_status, count(*) AS well_rows, count(DISTINCT well_id) AS wells
    FROM well_snapshots s LEFT JOIN dim_licence_status d ON d.licence_status = s.licence_status
    GROUP BY snapshot_date, d.licence_status
), unused AS (
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM well_snapshots)), licence_status FROM dim_licence_status
    EXCEPT
    SELECT snapshot_date, licence_status FROM counts
)
SELECT *, well_rows / sum(well_rows) OVER (PARTITION BY snapshot_date) AS row_share
FROM (FROM counts UNION ALL SELECT *, 0, 0 FROM unused)
