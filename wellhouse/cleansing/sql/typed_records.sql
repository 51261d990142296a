-- Price records with their date and price, each null where the text does not convert.
SELECT *,
    CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND period >= '0001'
        THEN try_cast(period AS DATE)
    END AS price_date,
    CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        THEN try_cast(round(try_cast(trim(value) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
    END AS oil_price_usd
FROM {{ sources/page_records }}
