WITH terms AS (
    SELECT run_date, licence_number,
           unnest(['licensee_code', 'licence_status', 'licence_issue_date']) AS column_name,
           unnest([licensee_code, licence_status, licence_issue_date::VARCHAR]) AS term
    FROM {{ cleansing/clean_wells }}
    WHERE trim(licence_number, ' ') <> ''
)
SELECT run_date, licence_number, column_name, count(*) AS well_rows,
       min(term) FILTER (trim(term, ' ') <> '') AS least_value,
       max(term) FILTER (trim(term, ' ') <> '') AS greatest_value
FROM terms
GROUP BY ALL
HAVING least_value <> greatest_value
