-- Every price page with its records and announced total; both are null for an unreadable page.
SELECT * EXCLUDE (document),
    CASE WHEN json_type(document, '$.response.data') = 'ARRAY'
        THEN json_extract(document, '$.response.data[*]')
    END AS elements,
    CASE WHEN elements IS NOT NULL THEN json_extract_string(document, '$.response.total') END AS total
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM price_pages)
