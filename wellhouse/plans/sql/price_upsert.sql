-- New keys are null.
SELECT max(oil_price_sk) AS oil_price_sk, series_code, price_date,
    last(oil_price_usd ORDER BY run_date NULLS FIRST) AS oil_price_usd,
    first(series_description ORDER BY run_date NULLS FIRST) AS series_description,
    max(run_date) AS last_run_date
FROM (FROM fact_oil_price UNION ALL BY NAME FROM {{ cleansing/valid_staged_prices }})
GROUP BY series_code, price_date
