WITH wells AS MATERIALIZED (
    SELECT snapshot_date, well_id, if(trim(operator_code, ' ') <> '', operator_code, NULL) AS operator_code
    FROM {{ marts/snapshot_states }}
), steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM wells)
    QUALIFY earlier IS NOT NULL
), sides AS (
    SELECT later, unnest([true, false]) AS is_opening,
        unnest([earlier, later]) AS own, unnest([later, earlier]) AS other
    FROM steps
), postings AS (
    SELECT later AS snapshot_date, w.operator_code, is_opening, o.well_id IS NULL AS is_alone,
        o.well_id IS NOT NULL AND o.operator_code IS DISTINCT FROM w.operator_code AS is_traded
    FROM sides
    JOIN wells w ON w.snapshot_date = own
    LEFT JOIN wells o ON o.snapshot_date = other AND o.well_id = w.well_id
)
SELECT snapshot_date, operator_code,
    count(*) FILTER (is_opening) AS opening_wells,
    count(*) FILTER (NOT is_opening AND is_alone) AS new_wells,
    count(*) FILTER (NOT is_opening AND is_traded) AS acquired_wells,
    count(*) FILTER (is_opening AND is_alone) AS dropped_wells,
    count(*) FILTER (is_opening AND is_traded) AS sold_wells,
    count(*) FILTER (NOT is_opening) AS closing_wells
FROM postings
GROUP BY snapshot_date, operator_code
