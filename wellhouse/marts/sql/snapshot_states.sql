-- The row loaded last for each well and snapshot date.
SELECT * FROM well_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, well_id ORDER BY snapshot_sk DESC) = 1
