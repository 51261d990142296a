WITH versions AS (
    SELECT well_id, effective_from, if(trim(mode_desc, ' ') <> '', mode_desc, 'Blank') AS from_mode
    FROM dim_well
    QUALIFY row_number() OVER (PARTITION BY well_id, effective_from ORDER BY well_sk DESC) = 1
), starts AS (
    FROM versions QUALIFY from_mode IS DISTINCT FROM lag(from_mode) OVER (PARTITION BY well_id ORDER BY effective_from)
)
SELECT s.from_mode, n.from_mode AS to_mode, count(*) AS stays,
    count(*) / sum(count(*)) OVER (PARTITION BY s.from_mode) AS stay_share,
    avg(n.effective_from - s.effective_from) AS avg_days
FROM starts s ASOF LEFT JOIN starts n ON n.well_id = s.well_id AND s.effective_from < n.effective_from
GROUP BY s.from_mode, n.from_mode
