-- Without the load time.
SELECT run_date, series_code, price_date, oil_price_usd, series_description
FROM {{ cleansing/typed_records }}
WHERE period IS NOT NULL AND oil_price_usd IS NOT NULL
