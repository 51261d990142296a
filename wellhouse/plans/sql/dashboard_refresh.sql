WITH runs AS MATERIALIZED {{ plans/runs }},
clean AS MATERIALIZED {{ cleansing/clean_wells }},
licensees AS MATERIALIZED (
    SELECT run_date, operator_code, count(DISTINCT licensee_code) > 1 AS has_several
    FROM {{ plans/operator_versions_by_run }} JOIN runs USING (run_no)
    WHERE is_current
    GROUP BY run_date, operator_code
), totals AS (
    SELECT run_date, count(DISTINCT well_id) AS wells, avg(well_total_depth) AS avg_well_depth,
        count(DISTINCT operator_code) FILTER (trim(operator_code, ' ') <> '') AS operators,
        nullif(count(*) FILTER (coalesce(trim(fluid_desc, ' '), '') IN ('', 'Blank')), 0) / count(*) AS blank_share
    FROM clean
    GROUP BY run_date
), leaders AS (
    SELECT run_date, operator_code, count(DISTINCT well_id) AS held
    FROM clean JOIN licensees USING (run_date, operator_code)
    GROUP BY run_date, operator_code
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY held DESC, operator_code) = 1
), recent_prices AS (
    SELECT r.run_date, last(oil_price_usd ORDER BY p.run_date NULLS FIRST) AS price
    FROM runs r
    JOIN (FROM fact_oil_price UNION ALL BY NAME FROM {{ cleansing/valid_staged_prices }}) p
        ON series_code = 'CRUDE_REF' AND coalesce(p.run_date <= r.run_date, true)
    GROUP BY r.run_date, price_date
    QUALIFY price_date > max(price_date) OVER (PARTITION BY r.run_date) - 30
)
SELECT r.run_date, coalesce(t.wells, 0) AS wells, coalesce(t.operators, 0) AS operators, t.avg_well_depth,
    l.operator_code AS top_operator, coalesce(l.held, 0) AS top_operator_wells, t.blank_share AS blank_fluid_share,
    (SELECT avg(price) FROM recent_prices WHERE run_date = r.run_date) AS avg_price_30d,
    (SELECT count(*) FROM licensees WHERE run_date = r.run_date AND has_several) AS multi_licensee_operators,
    (SELECT avg(has_several::INTEGER) FROM licensees WHERE run_date = r.run_date) AS multi_licensee_share,
    coalesce(q.quarantine_rows, 0) AS quarantine_rows
FROM runs r
LEFT JOIN totals t ON t.run_date = r.run_date
LEFT JOIN leaders l ON l.run_date = r.run_date
LEFT JOIN {{ quality/reconcile_layers }} q ON q.run_date = r.run_date
