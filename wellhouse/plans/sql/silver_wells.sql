-- Without the load time.
SELECT * EXCLUDE (raw_dates), 'WellList.txt' AS source_file FROM {{ cleansing/clean_wells }}
