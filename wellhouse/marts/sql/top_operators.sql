WITH totals AS (SELECT snapshot_date, count(DISTINCT well_id) AS all_wells FROM well_snapshots GROUP BY snapshot_date),
holdings AS (SELECT snapshot_date, operator_code, count(DISTINCT well_id) AS wells FROM well_snapshots GROUP BY ALL)
SELECT snapshot_date,
    (row_number() OVER (PARTITION BY snapshot_date ORDER BY wells DESC, operator_code))::INTEGER AS operator_rank,
    operator_code, wells, wells / all_wells AS well_share, licensee_count
FROM holdings JOIN totals USING (snapshot_date) JOIN {{ marts/licensee_counts }} USING (operator_code)
QUALIFY operator_rank <= 10
