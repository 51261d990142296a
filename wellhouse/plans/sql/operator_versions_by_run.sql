-- The operator dimension after each run of the classic merge; run 0 is the stored table. New keys are null.
WITH RECURSIVE runs AS MATERIALIZED {{ plans/runs }},
staged AS MATERIALIZED (
    SELECT DISTINCT run_date, operator_code, licensee_code
    FROM {{ cleansing/clean_wells }}
    WHERE trim(operator_code, ' ') <> ''
), versions AS (
    SELECT 0 AS run_no, operator_sk, operator_code, licensee_code, effective_from, effective_to, is_current
    -- The row of nulls keeps the recursion going while the dimension is empty.
    FROM (FROM dim_operator UNION ALL BY NAME SELECT NULL AS operator_code)
    UNION ALL (
        WITH judged AS (
            SELECT v.*, r.run_date, v.is_current AND EXISTS (
                FROM staged s
                WHERE s.run_date = r.run_date AND s.operator_code = v.operator_code
                    AND coalesce(s.licensee_code, '') <> coalesce(v.licensee_code, '')
            ) AS expires
            FROM versions v JOIN runs r ON r.run_no = v.run_no + 1
        )
        SELECT run_no + 1, operator_sk, operator_code, licensee_code, effective_from,
            if(expires, run_date, effective_to), is_current AND NOT expires
        FROM judged
        UNION ALL
        SELECT r.run_no + 1, NULL, s.operator_code, s.licensee_code, s.run_date, DATE '9999-12-31', true
        FROM staged s
        JOIN (SELECT DISTINCT run_no, run_date FROM judged) r USING (run_date)
        ANTI JOIN (FROM judged WHERE is_current AND NOT expires) k
            ON k.operator_code = s.operator_code AND k.licensee_code = s.licensee_code
    )
)
SELECT * FROM versions WHERE operator_code IS NOT NULL
