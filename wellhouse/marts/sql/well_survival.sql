WITH wells AS (
    SELECT if(trim(fluid_desc, ' ') <> '', fluid_desc, 'Blank') AS fluid, run_date, fin_drl_date,
           mode_desc IS NOT DISTINCT FROM 'ABANDONED' AS is_abandoned,
           if(is_abandoned, well_stat_date, run_date) AS seen_until
    FROM {{ cleansing/latest_clean_wells }}
    QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY row_id DESC) = 1
), lives AS MATERIALIZED (
    SELECT fluid, year(seen_until) - year(fin_drl_date) AS age_years, is_abandoned
    FROM wells
    WHERE seen_until BETWEEN fin_drl_date AND run_date
), ages AS (
    SELECT fluid, ages.age_years, count(*) AS wells_at_risk,
           count(*) FILTER (is_abandoned AND lives.age_years = ages.age_years) AS abandoned_wells
    FROM (SELECT fluid, unnest(range(max(age_years) + 1)) AS age_years FROM lives GROUP BY fluid) ages
    JOIN lives USING (fluid)
    WHERE lives.age_years >= ages.age_years
    GROUP BY ALL
)
SELECT *, product(1 - abandoned_wells / wells_at_risk) OVER (PARTITION BY fluid ORDER BY age_years) AS survival
FROM ages
