WITH pairs AS (
    SELECT operator_code, licensee_code, true AS is_staged FROM {{ cleansing/clean_wells }}
    UNION ALL
    SELECT operator_code, licensee_code, false FROM dim_operator WHERE is_current
)
SELECT translate(rtrim(operator_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS operator_key,
    translate(rtrim(licensee_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS licensee_key,
    count(*) FILTER (is_staged) AS row_count,
    count(DISTINCT (operator_code, licensee_code)) FILTER (is_staged) AS spellings,
    bool_or(NOT is_staged) AS is_known
FROM pairs
WHERE operator_key <> ''
GROUP BY operator_key, licensee_key
HAVING row_count > 0
