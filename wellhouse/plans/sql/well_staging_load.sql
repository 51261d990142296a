SELECT * EXCLUDE (row_id, run_date, raw_dates), NULL::TIMESTAMP AS ingestion_date
FROM {{ cleansing/latest_clean_wells }}
