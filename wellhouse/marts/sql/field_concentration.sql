WITH holdings AS (
    SELECT snapshot_date, field_code, operator_code, count(*) AS held,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, field_code) AS well_share
    FROM {{ marts/snapshot_states }}
    WHERE trim(operator_code, ' ') <> '' AND trim(field_code, ' ') <> '' AND field_code <> '000000'
    GROUP BY snapshot_date, field_code, operator_code
)
SELECT snapshot_date, field_code, sum(held)::BIGINT AS wells, count(*) AS operators,
    first(operator_code ORDER BY held DESC, operator_code) AS leading_operator, max(well_share) AS leading_share,
    sum(well_share * well_share) AS concentration
FROM holdings
GROUP BY snapshot_date, field_code
