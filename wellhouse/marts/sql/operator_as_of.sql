SELECT snapshot_date, h.operator_code, licensee_code, max(operator_sk) AS operator_sk, operator_wells
FROM (
    SELECT snapshot_date, operator_code, count(DISTINCT well_id) AS operator_wells
    FROM well_snapshots
    WHERE operator_code IS NOT NULL
    GROUP BY ALL
) h
LEFT JOIN dim_operator d ON d.operator_code = h.operator_code AND effective_from <= snapshot_date
    AND coalesce(effective_to, DATE 'infinity') > snapshot_date
GROUP BY ALL
