WITH compared AS (
    SELECT series_code, price_date, s.run_date, s.oil_price_usd AS new_price,
        coalesce(
            lag(s.oil_price_usd) OVER (PARTITION BY series_code, price_date ORDER BY s.run_date), f.oil_price_usd
        ) AS old_price
    FROM {{ cleansing/valid_staged_prices }} s LEFT JOIN fact_oil_price f USING (series_code, price_date)
)
SELECT series_code, price_date, run_date,
    (row_number() OVER (PARTITION BY series_code, price_date ORDER BY run_date))::INTEGER AS revision_no,
    old_price, new_price, (new_price - old_price)::DECIMAL(11, 2) AS price_change
FROM compared
WHERE old_price <> new_price
