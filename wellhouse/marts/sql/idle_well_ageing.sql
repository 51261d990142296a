WITH wells AS (
    SELECT CASE WHEN trim(operator_code, ' ') <> '' THEN operator_code END AS operator_code, run_date, mode_desc,
        CASE WHEN mode_desc = 'SUSPENDED' THEN well_stat_date END AS idle_since
    FROM {{ cleansing/latest_clean_wells }}
    QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY row_id DESC) = 1
)
SELECT operator_code,
    count(*) FILTER (mode_desc IN ('FLOWING', 'PUMPING')) AS active_wells,
    count(*) FILTER (mode_desc = 'SUSPENDED') AS idle_wells,
    count(*) FILTER (idle_since <= run_date - INTERVAL 1 YEAR) AS idle_1y_wells,
    count(*) FILTER (idle_since <= run_date - INTERVAL 5 YEAR) AS idle_5y_wells,
    count(*) FILTER (idle_since <= run_date - INTERVAL 10 YEAR) AS idle_10y_wells,
    min(idle_since) AS longest_idle_since,
    idle_wells / nullif(active_wells, 0) AS idle_per_active
FROM wells
GROUP BY operator_code
HAVING idle_wells > 0
