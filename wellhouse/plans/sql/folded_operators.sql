SELECT * REPLACE (
    translate(rtrim(operator_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS operator_code,
    translate(rtrim(licensee_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS licensee_code
)
FROM main.dim_operator
