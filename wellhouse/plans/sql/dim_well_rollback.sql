SELECT * EXCLUDE (created_at, updated_at) REPLACE (
    if(was_reopened, DATE '9999-12-31', effective_to) AS effective_to, is_current OR was_reopened AS is_current
)
FROM (
    SELECT *, coalesce(effective_to > DATE '2024-06-30' AND effective_to < DATE '9999-12-31', false) AS was_reopened
    FROM dim_well
    WHERE effective_from <= DATE '2024-06-30'
)
