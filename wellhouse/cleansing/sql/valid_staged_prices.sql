-- The staged records that enter the price fact.
SELECT run_date, series_code, price_date, oil_price_usd, series_description
FROM {{ cleansing/newest_records }}
WHERE price_date IS NOT NULL AND oil_price_usd IS NOT NULL
