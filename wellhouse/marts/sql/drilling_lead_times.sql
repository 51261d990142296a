WITH wells AS (
    SELECT *,
        CASE WHEN fin_drl_date BETWEEN licence_issue_date AND run_date
             THEN fin_drl_date - licence_issue_date END AS days
    FROM {{ cleansing/latest_clean_wells }}
    QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY row_id DESC) = 1
)
SELECT year(licence_issue_date)::INTEGER AS licence_year, count(*) AS wells, count(days) AS timed_wells,
    avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM wells
WHERE licence_issue_date <= run_date
GROUP BY licence_year
