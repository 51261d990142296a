WITH falls AS (
    SELECT series_code, price_date AS trough_date, oil_price_usd AS trough_price,
        max(oil_price_usd) OVER (PARTITION BY series_code ORDER BY price_date) AS peak_price,
        (peak_price - trough_price)::DECIMAL(11, 2) AS fall_usd
    FROM fact_oil_price
), worst AS (
    FROM falls
    WHERE fall_usd > 0
    QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY fall_usd DESC, trough_date) = 1
)
SELECT series_code, max(price_date) FILTER (price_date < trough_date AND oil_price_usd = peak_price) AS peak_date,
    peak_price, trough_date, trough_price, fall_usd,
    min(price_date) FILTER (price_date > trough_date AND oil_price_usd >= peak_price) AS recovery_date
FROM worst JOIN fact_oil_price USING (series_code)
GROUP BY ALL
