SELECT series_code, period, value, series_description, product_name, units
FROM {{ cleansing/newest_records }}
WHERE run_date = (SELECT max(run_date) FROM price_pages)
