WITH latest AS (SELECT max(snapshot_date) FROM well_snapshots),
sizes (archive_name, row_count) AS (
    SELECT 'dim_operator', count(*) FROM dim_operator WHERE is_current
    UNION ALL SELECT 'dim_well', count(*) FROM dim_well WHERE is_current
    UNION ALL SELECT 'fact_wellsnapshot', count(*) FROM well_snapshots WHERE snapshot_date = (FROM latest)
    UNION ALL SELECT 'dim_licencestatus', count(*) FROM dim_licence_status
    UNION ALL SELECT 'dim_welltype', count(*) FROM dim_well_type
    UNION ALL SELECT 'vw_WellMarketTrend', count(*) FROM {{ marts/market_trend }} WHERE snapshot_date = (FROM latest)
)
SELECT archive_name, (FROM latest) AS archive_date, row_count FROM sizes
