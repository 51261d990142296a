SELECT series_code, price_date, oil_price_usd, count(*) OVER span AS price_days,
    avg(oil_price_usd) OVER span AS avg_price_30d,
    price_date = max(price_date) OVER (PARTITION BY series_code) AS is_latest
FROM fact_oil_price
WINDOW span AS (PARTITION BY series_code ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
