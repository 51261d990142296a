WITH versions AS (
    FROM dim_well
    WHERE trim(operator_code, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY well_id, effective_from ORDER BY well_sk DESC) = 1
)
SELECT date_trunc('month', v.effective_from)::DATE AS transfer_month,
    p.operator_code AS from_operator, v.operator_code AS to_operator,
    count(*) AS transfers, count(DISTINCT v.well_id) AS wells
FROM versions v ASOF JOIN versions p ON p.well_id = v.well_id AND v.effective_from > p.effective_from
GROUP BY transfer_month, from_operator, to_operator
HAVING from_operator <> to_operator
