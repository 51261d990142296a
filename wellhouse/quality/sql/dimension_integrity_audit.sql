WITH versions AS MATERIALIZED (
    SELECT *, coalesce(effective_to, DATE '9999-12-31') AS ends
    FROM (
        SELECT 'dim_operator' AS dimension_name, operator_code AS business_key, licensee_code, operator_sk AS sk,
            effective_from, effective_to, is_current
        FROM dim_operator
        UNION ALL
        SELECT 'dim_well', well_id, NULL, well_sk, effective_from, effective_to, is_current FROM dim_well
    )
), judged AS (
    SELECT *, EXISTS (
        FROM versions o
        WHERE o.dimension_name = v.dimension_name AND o.business_key = v.business_key
            AND o.licensee_code IS NOT DISTINCT FROM v.licensee_code AND o.sk <> v.sk
            AND greatest(o.effective_from, v.effective_from) < least(o.ends, v.ends)
    ) AS is_overlapping
    FROM versions v
)
SELECT dimension_name, business_key, licensee_code, count(*) AS versions,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (ends < effective_from) AS reversed_rows,
    count(*) FILTER (is_current <> (ends = DATE '9999-12-31')) AS wrong_flag_rows,
    count(*) FILTER (is_overlapping) AS overlapping_rows
FROM judged
GROUP BY dimension_name, business_key, licensee_code
HAVING current_rows > 1 OR reversed_rows + wrong_flag_rows + overlapping_rows > 0
