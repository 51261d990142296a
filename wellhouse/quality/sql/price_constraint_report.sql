WITH records AS (
    SELECT *, period IS NOT NULL AND value IS NOT NULL AS is_given,
        count(oil_price_usd) OVER day AS prices, count(DISTINCT oil_price_usd) OVER day AS different_prices
    FROM {{ cleansing/typed_records }}
    WINDOW day AS (PARTITION BY run_date, series_code, price_date)
)
SELECT run_date, series_code, count(record_no) AS records,
    count(*) FILTER (NOT is_given) AS skipped,
    count(*) FILTER (is_given AND price_date IS NULL) AS bad_dates,
    count(*) FILTER (is_given AND oil_price_usd IS NULL) AS bad_prices,
    count(DISTINCT price_date) FILTER (prices > 1) AS repeated_dates,
    count(DISTINCT price_date) FILTER (different_prices > 1) AS conflicting_dates,
    bad_dates + bad_prices + repeated_dates = 0 AS is_loadable
FROM (SELECT DISTINCT run_date, series_code FROM price_pages) LEFT JOIN records USING (run_date, series_code)
GROUP BY run_date, series_code
