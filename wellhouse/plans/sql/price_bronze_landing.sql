SELECT * FROM {{ sources/page_records }}
