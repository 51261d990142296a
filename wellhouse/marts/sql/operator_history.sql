SELECT operator_sk, operator_code,
    (row_number() OVER (
        PARTITION BY operator_code ORDER BY effective_from, licensee_code NULLS FIRST, operator_sk
    ))::INTEGER AS version_no,
    licensee_code, effective_from, effective_to, is_current,
    (nullif(effective_to, DATE '9999-12-31') - effective_from)::INTEGER AS days_valid
FROM dim_operator
