WITH points AS (
    SELECT operator_code, oil_price_usd AS price,
        count(DISTINCT well_id) FILTER (mode_desc IN ('FLOWING', 'PUMPING')) AS active
    FROM well_snapshots JOIN {{ marts/last_known_prices }} USING (snapshot_date)
    WHERE trim(operator_code, ' ') <> ''
    GROUP BY operator_code, snapshot_date, oil_price_usd
)
SELECT operator_code, count(*) AS dates_used, avg(active) AS avg_active_wells,
    CASE WHEN count(DISTINCT price) > 1 THEN if(count(DISTINCT active) > 1, regr_slope(active, price), 0) END
        AS wells_per_dollar,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT active) > 1 THEN corr(active, price) END AS correlation
FROM points
GROUP BY operator_code
