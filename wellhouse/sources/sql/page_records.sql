-- One row of text per record of the readable price pages.
SELECT page_id, (place - 1)::INTEGER AS record_no, run_date, fetched_at, series_code,
    json_extract_string(element, '$.period') AS period,
    json_extract_string(element, '$.value') AS value,
    json_extract_string(element, '$."series-description"') AS series_description,
    json_extract_string(element, '$."product-name"') AS product_name,
    json_extract_string(element, '$.units') AS units
FROM (
    SELECT page_id, run_date, fetched_at, series_code,
        unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM {{ sources/parsed_pages }}
)
