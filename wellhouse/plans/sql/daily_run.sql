WITH known AS (
    SELECT DISTINCT run_date, operator_code
    FROM {{ plans/operator_versions_by_run }} JOIN {{ plans/runs }} USING (run_no)
    WHERE is_current
), prices AS (
    SELECT price_date, last(oil_price_usd ORDER BY run_date NULLS FIRST) AS price
    FROM (FROM fact_oil_price UNION ALL BY NAME FROM {{ cleansing/valid_staged_prices }})
    WHERE series_code = 'CRUDE_REF' AND (run_date IS NULL OR run_date <= price_date)
    GROUP BY price_date
)
SELECT w.run_date AS snapshot_date, k.operator_code, p.price AS latest_oil_price_usd,
    count(DISTINCT w.well_id) AS total_wells, avg(w.well_total_depth) AS avg_well_depth
FROM {{ cleansing/clean_wells }} w
LEFT JOIN known k ON k.run_date = w.run_date AND k.operator_code = w.operator_code
LEFT JOIN prices p ON p.price_date = w.run_date
GROUP BY ALL
