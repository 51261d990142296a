WITH steps AS (
    SELECT series_code, lag(price_date) OVER series AS last_priced, price_date AS next_priced,
        (oil_price_usd - lag(oil_price_usd) OVER series)::DECIMAL(11, 2) AS price_change
    FROM fact_oil_price
    WINDOW series AS (PARTITION BY series_code ORDER BY price_date)
)
SELECT series_code, last_priced, next_priced, count(*)::INTEGER AS missing_days, price_change
FROM steps
JOIN (SELECT DISTINCT price_date FROM fact_oil_price) ON price_date > last_priced AND price_date < next_priced
GROUP BY ALL
