-- New keys are null. A version lasts until the first run that stages its operator without its licensee.
WITH staged AS MATERIALIZED (
    SELECT DISTINCT run_date, operator_code, licensee_code
    FROM {{ cleansing/clean_wells }}
    WHERE trim(operator_code, ' ') <> ''
), operator_runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY operator_code ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT operator_code, run_date FROM staged)
), held AS (
    FROM staged
    UNION ALL
    SELECT NULL, operator_code, licensee_code FROM dim_operator WHERE is_current
), versions AS (
    SELECT operator_sk, operator_code, licensee_code, effective_from, effective_to, is_current FROM dim_operator
    UNION ALL
    SELECT NULL, s.operator_code, s.licensee_code, s.run_date, DATE '9999-12-31', true
    FROM staged s
    JOIN operator_runs r USING (operator_code, run_date)
    ANTI JOIN held h ON h.operator_code = s.operator_code
        AND h.licensee_code IS NOT DISTINCT FROM s.licensee_code AND h.run_date IS NOT DISTINCT FROM r.previous_run
), ended AS (
    SELECT *, (
        SELECT min(r.run_date) FROM operator_runs r
        WHERE v.is_current AND r.operator_code = v.operator_code
            AND (v.operator_sk IS NOT NULL OR r.run_date > v.effective_from)
            AND NOT EXISTS (
                FROM staged s
                WHERE s.run_date = r.run_date AND s.operator_code = v.operator_code
                    AND s.licensee_code IS NOT DISTINCT FROM v.licensee_code
            )
    ) AS ended_on
    FROM versions v
)
SELECT operator_sk, operator_code, licensee_code, effective_from,
    coalesce(ended_on, effective_to) AS effective_to, is_current AND ended_on IS NULL AS is_current
FROM ended
