WITH clean AS MATERIALIZED {{ cleansing/clean_wells }},
latest AS (SELECT max(run_date) FROM well_extracts)
SELECT well_id,
    if(
        EXISTS (FROM well_extracts WHERE run_date = (FROM latest) AND uwi_display_format = d.well_id),
        'invalid', 'absent'
    ) AS cause,
    (SELECT max(run_date) FROM clean WHERE clean.well_id = d.well_id) AS last_staged,
    current_rows, current_since
FROM (
    SELECT well_id, count(*) AS current_rows, min(effective_from) AS current_since
    FROM dim_well
    WHERE is_current
    GROUP BY well_id
) d
ANTI JOIN (FROM clean WHERE run_date = (FROM latest)) USING (well_id)
