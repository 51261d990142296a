SELECT snapshot_date, operator_code, total_wells, price_date, oil_price_usd,
    (snapshot_date - price_date)::INTEGER AS price_age_days
FROM {{ marts/market_trend }} LEFT JOIN {{ marts/last_known_prices }} USING (snapshot_date)
