-- The well dimension after each run of the classic merge; run 0 is the stored table. New keys are null.
WITH RECURSIVE runs AS MATERIALIZED {{ plans/runs }},
staged AS MATERIALIZED (
    SELECT run_date, well_id, well_name, field_code, licensee_code, operator_code, well_total_depth,
        well_stat_code, fluid_desc, mode_desc
    FROM {{ cleansing/clean_wells }}
), versions AS (
    SELECT 0 AS run_no, * EXCLUDE (created_at, updated_at)
    -- The row of nulls keeps the recursion going while the dimension is empty.
    FROM (FROM dim_well UNION ALL BY NAME SELECT NULL AS well_id)
    UNION ALL (
        WITH judged AS (
            SELECT v.*, r.run_date, v.is_current AND EXISTS (
                FROM staged s
                WHERE s.run_date = r.run_date AND s.well_id = v.well_id
                    AND [ifnull(s.operator_code, ''), ifnull(s.well_stat_code, ''), ifnull(s.mode_desc, '')]
                        <> [ifnull(v.operator_code, ''), ifnull(v.well_stat_code, ''), ifnull(v.mode_desc, '')]
            ) AS expires
            FROM versions v JOIN runs r ON r.run_no = v.run_no + 1
        )
        SELECT * EXCLUDE (run_date, expires) REPLACE (
            run_no + 1 AS run_no,
            if(expires, run_date, effective_to) AS effective_to,
            is_current AND NOT expires AS is_current
        )
        FROM judged
        UNION ALL
        SELECT r.run_no + 1, NULL, s.* EXCLUDE (run_date), s.run_date, DATE '9999-12-31', true
        FROM staged s
        JOIN (SELECT DISTINCT run_no, run_date FROM judged) r ON r.run_date = s.run_date
        ANTI JOIN (FROM judged WHERE is_current AND NOT expires) k ON k.well_id = s.well_id
    )
)
SELECT * FROM versions WHERE well_id IS NOT NULL
