WITH versions AS MATERIALIZED (
    SELECT operator_code, well_id, effective_from AS starts, coalesce(effective_to, DATE '9999-12-31') AS ends
    FROM dim_well
    WHERE trim(operator_code, ' ') <> ''
)
SELECT operator_code, change_date,
    count(DISTINCT well_id) FILTER (starts <= change_date AND change_date < ends) AS wells_held,
    wells_held - count(DISTINCT well_id) FILTER (starts < change_date AND change_date <= ends) AS net_change
FROM (SELECT DISTINCT operator_code, unnest([starts, ends]) AS change_date FROM versions)
JOIN versions USING (operator_code)
WHERE change_date < DATE '9999-12-31'
GROUP BY operator_code, change_date
HAVING net_change <> 0
