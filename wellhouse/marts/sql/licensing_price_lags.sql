WITH licences AS (
    SELECT date_trunc('month', min(licence_issue_date)) AS month
    FROM {{ cleansing/clean_wells }}
    WHERE licence_issue_date IS NOT NULL AND trim(licence_number, ' ') <> ''
    GROUP BY licence_number
), counts AS MATERIALIZED (
    SELECT month, count(*) AS issued FROM licences GROUP BY month
), prices AS (
    SELECT series_code, date_trunc('month', price_date) AS month,
        sum(oil_price_usd * 100)::DOUBLE / count(*) AS price, unnest(range(13))::INTEGER AS lag_months
    FROM fact_oil_price
    GROUP BY series_code, month
), pairs AS (
    SELECT series_code, lag_months, price,
        CASE WHEN p.month + to_months(lag_months)
            BETWEEN (SELECT min(month) FROM counts) AND (SELECT max(month) FROM counts)
            THEN coalesce(c.issued, 0)
        END AS issued
    FROM prices p LEFT JOIN counts c ON c.month = p.month + to_months(lag_months)
)
SELECT series_code, lag_months, count(issued) AS months_used,
    CASE WHEN months_used >= 3 AND count(DISTINCT issued) > 1 AND count(DISTINCT price) FILTER (issued IS NOT NULL) > 1
        THEN corr(issued, price)
    END AS correlation
FROM pairs
GROUP BY series_code, lag_months
