-- A row belongs to the period that opens at the latest start, up to its own, that no earlier row reaches.
WITH covering AS (
    SELECT operator_code, licensee_code, effective_from AS starts, coalesce(effective_to, DATE '9999-12-31') AS ends
    FROM dim_operator
    WHERE starts < ends
), openings AS (
    FROM covering c
    WHERE NOT EXISTS (
        FROM covering e
        WHERE e.operator_code = c.operator_code AND e.licensee_code IS NOT DISTINCT FROM c.licensee_code
            AND e.starts < c.starts AND e.ends >= c.starts
    )
)
SELECT operator_code, licensee_code, effective_from, max(ends) AS effective_to,
    max(ends) = DATE '9999-12-31' AS is_current, count(*) AS versions_joined
FROM (
    SELECT *, (
        SELECT max(o.starts) FROM openings o
        WHERE o.operator_code = c.operator_code AND o.licensee_code IS NOT DISTINCT FROM c.licensee_code
            AND o.starts <= c.starts
    ) AS effective_from
    FROM covering c
)
GROUP BY operator_code, licensee_code, effective_from
