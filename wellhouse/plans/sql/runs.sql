-- The run dates of both sources, numbered from 1.
SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no
FROM (SELECT run_date FROM well_extracts UNION SELECT run_date FROM price_pages)
