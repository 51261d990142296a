-- New keys are null. A version lasts until the first run that stages its well in another state.
WITH staged AS MATERIALIZED (
    SELECT *, lag(state) OVER (PARTITION BY well_id ORDER BY run_date) AS previous_state
    FROM (
        SELECT *, [ifnull(operator_code, ''), ifnull(well_stat_code, ''), ifnull(mode_desc, '')] AS state
        FROM {{ cleansing/clean_wells }}
        QUALIFY row_number() OVER (PARTITION BY run_date, well_id ORDER BY row_id DESC) = 1
    )
), stored AS (
    SELECT *, well_sk < max(well_sk) OVER (PARTITION BY well_id, is_current, state) AS is_double
    FROM (SELECT *, [ifnull(operator_code, ''), ifnull(well_stat_code, ''), ifnull(mode_desc, '')] AS state
          FROM dim_well)
), versions AS (
    FROM stored
    UNION ALL BY NAME
    SELECT *, run_date AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current, false AS is_double
    FROM staged s
    WHERE previous_state <> state OR previous_state IS NULL AND NOT EXISTS (
        FROM stored d WHERE d.is_current AND d.well_id = s.well_id AND d.state = s.state
    )
), ended AS (
    SELECT *, (
        SELECT min(s.run_date) FROM staged s
        WHERE v.is_current AND s.well_id = v.well_id AND (v.is_double OR s.state <> v.state)
            AND (v.well_sk IS NOT NULL OR s.run_date > v.effective_from)
    ) AS ended_on
    FROM versions v
)
SELECT well_sk, well_id, well_name, field_code, licensee_code, operator_code, well_total_depth, well_stat_code,
    fluid_desc, mode_desc, effective_from,
    coalesce(ended_on, effective_to) AS effective_to, is_current AND ended_on IS NULL AS is_current
FROM ended
