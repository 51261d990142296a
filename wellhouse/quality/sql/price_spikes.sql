WITH days AS (
    SELECT series_code, price_date, lag(oil_price_usd) OVER series AS price_before, oil_price_usd,
           lead(oil_price_usd) OVER series AS price_after
    FROM fact_oil_price
    WINDOW series AS (PARTITION BY series_code ORDER BY price_date)
), judged AS (
    SELECT *,
           CASE WHEN oil_price_usd > greatest(price_before, price_after)
                THEN oil_price_usd - greatest(price_before, price_after)
                WHEN oil_price_usd < least(price_before, price_after)
                THEN oil_price_usd - least(price_before, price_after) END AS spike_usd,
           sum(abs(oil_price_usd - price_before)) OVER recent AS moved, count(price_before) OVER recent AS moves
    FROM days
    WINDOW recent AS (PARTITION BY series_code ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (moved, moves), moved::DOUBLE / moves AS usual_move
FROM judged
WHERE price_after IS NOT NULL AND abs(spike_usd) * moves > 3 * moved
