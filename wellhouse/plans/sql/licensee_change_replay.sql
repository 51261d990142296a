WITH wells AS MATERIALIZED {{ cleansing/latest_clean_wells }},
chosen AS (
    SELECT run_date, operator_code, licensee_code AS old_code
    FROM wells
    WHERE trim(operator_code, ' ') <> '' AND trim(licensee_code, ' ') <> ''
    GROUP BY run_date, operator_code, licensee_code
    ORDER BY count(*) DESC, operator_code, licensee_code
    LIMIT 1
), staged AS (
    SELECT 1 AS merge_no, licensee_code FROM wells JOIN chosen USING (operator_code)
    UNION
    SELECT 2, if(licensee_code = old_code, 'NEWCO', licensee_code) FROM wells JOIN chosen USING (operator_code)
), candidates AS (
    -- Stored rows and possible inserts, each with the merge that would expire it.
    SELECT *, (
        SELECT min(s.merge_no) FROM staged s
        WHERE c.is_current AND s.merge_no > c.merge_no AND ifnull(s.licensee_code, '') <> ifnull(c.licensee_code, '')
    ) AS expired_by
    FROM (
        SELECT 0 AS merge_no, licensee_code, effective_from, effective_to, is_current
        FROM dim_operator JOIN chosen USING (operator_code)
        UNION ALL
        SELECT merge_no, licensee_code, (SELECT run_date FROM chosen), DATE '9999-12-31', true FROM staged
    ) c
)
SELECT (SELECT operator_code FROM chosen) AS operator_code, licensee_code, effective_from,
    if(expired_by IS NULL, effective_to, (SELECT run_date FROM chosen)) AS effective_to,
    is_current AND expired_by IS NULL AS is_current
FROM candidates c
WHERE NOT EXISTS (
    FROM candidates e
    WHERE e.merge_no < c.merge_no AND e.licensee_code = c.licensee_code AND e.is_current
        AND coalesce(e.expired_by, 3) > c.merge_no
)
