-- Holding can only change where a row starts or ends, so those days are compared with the day before.
WITH versions AS MATERIALIZED (
    SELECT operator_code, licensee_code, effective_from AS starts, coalesce(effective_to, DATE '9999-12-31') AS ends
    FROM dim_operator
    WHERE trim(licensee_code, ' ') <> ''
), days AS (
    SELECT DISTINCT operator_code, licensee_code, unnest([starts, ends]) AS change_date FROM versions
), holding AS (
    SELECT operator_code, licensee_code, change_date,
        bool_or(starts <= change_date AND change_date < ends) AS today,
        bool_or(starts < change_date AND change_date <= ends) AS yesterday
    FROM days JOIN versions USING (operator_code, licensee_code)
    WHERE change_date < DATE '9999-12-31'
    GROUP BY ALL
)
SELECT operator_code, licensee_code, change_date, if(today, 'gained', 'lost') AS change_type,
    change_date = min(change_date) OVER (PARTITION BY operator_code) AS is_initial
FROM holding
WHERE today <> yesterday
