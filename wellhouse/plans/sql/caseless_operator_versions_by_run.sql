-- The classic merge of folded tables, with each version given back its stored or its smallest staged spelling.
WITH folded AS (
    WITH well_extracts AS {{ plans/folded_extracts }}, dim_operator AS {{ plans/folded_operators }}
    FROM {{ plans/operator_versions_by_run }}
), spellings AS (
    SELECT run_date,
        translate(rtrim(operator_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS operator_key,
        translate(rtrim(licensee_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS licensee_key,
        min([operator_code, licensee_code]) AS codes
    FROM {{ cleansing/clean_wells }}
    GROUP BY ALL
)
SELECT f.run_no, f.operator_code AS operator_key, f.licensee_code AS licensee_key, f.operator_sk,
    if(f.operator_sk IS NULL, s.codes[1], d.operator_code) AS operator_code,
    if(f.operator_sk IS NULL, s.codes[2], d.licensee_code) AS licensee_code,
    f.effective_from, f.effective_to, f.is_current
FROM folded f
LEFT JOIN dim_operator d ON d.operator_sk = f.operator_sk
LEFT JOIN spellings s ON s.run_date = f.effective_from
    AND s.operator_key = f.operator_code AND s.licensee_key IS NOT DISTINCT FROM f.licensee_code
