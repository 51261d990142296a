-- The latest benchmark price on or before each snapshot date that has one.
SELECT snapshot_date, max(price_date) AS price_date, arg_max(oil_price_usd, price_date) AS oil_price_usd
FROM (SELECT DISTINCT snapshot_date FROM well_snapshots)
JOIN fact_oil_price ON series_code = 'CRUDE_REF' AND price_date <= snapshot_date
GROUP BY snapshot_date
