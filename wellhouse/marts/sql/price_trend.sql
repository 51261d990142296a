SELECT series_code, grain, date_trunc(grain, price_date)::DATE AS period_start, count(*) AS price_days,
    avg(oil_price_usd) AS avg_price, min(oil_price_usd) AS min_price, max(oil_price_usd) AS max_price,
    arg_min(oil_price_usd, price_date) AS first_price, arg_max(oil_price_usd, price_date) AS last_price
FROM (SELECT *, unnest(['month', 'year']) AS grain FROM fact_oil_price)
GROUP BY series_code, grain, period_start
