WITH days AS (
    SELECT oil_price_usd AS price, count(DISTINCT well_id) AS wells,
        count(DISTINCT well_id) FILTER (mode_desc IN ('FLOWING', 'PUMPING')) AS active
    FROM well_snapshots JOIN fact_oil_price ON series_code = 'CRUDE_REF' AND price_date = snapshot_date
    GROUP BY snapshot_date, oil_price_usd
)
SELECT 'total_wells' AS measure, count(*) AS dates_used,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT wells) > 1 THEN corr(wells, price) END AS correlation
FROM days
UNION ALL
SELECT 'active_wells', count(*),
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT active) > 1 THEN corr(active, price) END
FROM days
