-- The wells not yet abandoned on the last two snapshot dates, and whether they were by the next.
WITH states AS {{ marts/snapshot_states }},
dates AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM well_snapshots)
    ORDER BY snapshot_date DESC LIMIT 2
)
SELECT today.snapshot_date, today.well_id,
       CASE WHEN later.well_id IS NOT NULL THEN later.mode_desc IS NOT DISTINCT FROM 'ABANDONED' END AS was_abandoned
FROM states today
JOIN dates USING (snapshot_date)
LEFT JOIN states later ON later.well_id = today.well_id AND later.snapshot_date = dates.next_date
WHERE today.mode_desc IS DISTINCT FROM 'ABANDONED'
