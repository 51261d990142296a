WITH lake AS (
    SELECT series_code, price_date, list(DISTINCT oil_price_usd) AS prices, count(*) AS lake_rows
    FROM {{ plans/price_gold_lake }}
    WHERE run_date = (SELECT max(run_date) FROM price_pages)
    GROUP BY series_code, price_date
)
SELECT series_code,
    count(*) FILTER (oil_price_usd IS NOT NULL AND prices = [oil_price_usd]) AS equal_dates,
    count(*) FILTER (oil_price_usd IS NOT NULL AND prices <> [oil_price_usd]) AS differing_dates,
    count(price_date) FILTER (oil_price_usd IS NULL) AS lake_only_dates,
    count(*) FILTER (prices IS NULL) AS fact_only_dates,
    coalesce(max(lake_rows) FILTER (price_date IS NULL), 0) AS undated_rows
FROM lake FULL JOIN {{ plans/price_upsert }} USING (series_code, price_date)
GROUP BY series_code
