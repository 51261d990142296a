WITH wells AS (
    SELECT * REPLACE (
        CASE WHEN operator_code IN (SELECT operator_code FROM dim_operator WHERE is_current) THEN operator_code END
            AS operator_code
    )
    FROM well_snapshots
)
SELECT snapshot_date, operator_code,
    (SELECT oil_price_usd FROM fact_oil_price WHERE series_code = 'CRUDE_REF' AND price_date = snapshot_date)
        AS latest_oil_price_usd,
    count(DISTINCT well_id) AS total_wells, avg(well_total_depth) AS avg_well_depth
FROM wells
GROUP BY snapshot_date, operator_code
