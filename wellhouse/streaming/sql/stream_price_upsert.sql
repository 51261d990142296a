SELECT series_code, price_date, oil_price_usd, page_id AS source_page_id, fetched_at
FROM (FROM fact_oil_price UNION ALL BY NAME FROM {{ cleansing/typed_records }})
WHERE price_date IS NOT NULL AND oil_price_usd IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_code, price_date ORDER BY fetched_at DESC NULLS LAST, page_id DESC, record_no DESC
) = 1
