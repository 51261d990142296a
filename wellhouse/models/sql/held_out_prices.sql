-- The latest fifth of each series with at least 50 prices, each beside the price before it.
SELECT series_code, price_date, oil_price_usd,
       lag(oil_price_usd) OVER (PARTITION BY series_code ORDER BY price_date) AS last_price
FROM fact_oil_price
QUALIFY count(*) OVER (PARTITION BY series_code) >= 50
    AND row_number() OVER (PARTITION BY series_code ORDER BY price_date DESC)
        <= count(*) OVER (PARTITION BY series_code) // 5
