WITH RECURSIVE held AS MATERIALIZED (
    SELECT snapshot_date, well_id, operator_code FROM {{ marts/snapshot_states }} WHERE trim(operator_code, ' ') <> ''
), vanished AS MATERIALIZED (
    SELECT *, (SELECT min(snapshot_date) FROM well_snapshots WHERE snapshot_date > last_seen) AS next_date
    FROM (SELECT operator_code, max(snapshot_date) AS last_seen FROM held GROUP BY operator_code)
    WHERE last_seen < (SELECT max(snapshot_date) FROM well_snapshots)
), heirs AS MATERIALIZED (
    SELECT v.operator_code, n.operator_code AS direct_successor, count(*) AS wells_passed
    FROM vanished v
    JOIN held h ON h.operator_code = v.operator_code AND h.snapshot_date = v.last_seen
    JOIN held n ON n.well_id = h.well_id AND n.snapshot_date = v.next_date
    GROUP BY v.operator_code, n.operator_code
    QUALIFY row_number() OVER (PARTITION BY v.operator_code ORDER BY count(*) DESC, n.operator_code) = 1
), chains AS (
    SELECT operator_code, direct_successor AS reached, 1 AS hops FROM heirs
    UNION ALL
    SELECT c.operator_code, h.direct_successor, hops + 1 FROM chains c JOIN heirs h ON h.operator_code = c.reached
)
SELECT operator_code, last_seen, direct_successor, coalesce(wells_passed, 0) AS wells_passed,
    arg_max(reached, hops) AS final_successor, coalesce(max(hops), 0) AS hops
FROM vanished LEFT JOIN heirs USING (operator_code) LEFT JOIN chains USING (operator_code)
GROUP BY operator_code, last_seen, direct_successor, wells_passed
