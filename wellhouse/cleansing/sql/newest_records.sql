-- What each run stages: the last fetched record of each series' 5000 greatest periods.
SELECT *
FROM (
    SELECT * FROM {{ cleansing/typed_records }}
    WHERE period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, series_code, period ORDER BY fetched_at DESC, page_id DESC, record_no DESC
    ) = 1
)
QUALIFY row_number() OVER (PARTITION BY run_date, series_code ORDER BY period DESC) <= 5000
