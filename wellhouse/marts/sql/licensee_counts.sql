SELECT operator_code, count(DISTINCT licensee_code) AS licensee_count
FROM dim_operator
WHERE is_current
GROUP BY operator_code
