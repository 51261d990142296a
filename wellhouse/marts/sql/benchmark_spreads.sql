WITH spreads AS (
    SELECT p.series_code, date_trunc('month', price_date)::DATE AS price_month, p.oil_price_usd AS price,
        b.oil_price_usd AS benchmark, (price - benchmark)::DECIMAL(11, 2) AS spread
    FROM fact_oil_price p JOIN fact_oil_price b USING (price_date)
    WHERE p.series_code <> 'CRUDE_REF' AND b.series_code = 'CRUDE_REF'
)
SELECT series_code, price_month, count(*) AS shared_days, avg(spread) AS avg_spread, min(spread) AS min_spread,
    max(spread) AS max_spread,
    CASE WHEN min(price) < max(price) AND min(benchmark) < max(benchmark) THEN corr(price, benchmark) END AS correlation
FROM spreads
GROUP BY series_code, price_month
