SELECT * FROM (VALUES
    ('staging.Silver_Wells', (SELECT count(*) FROM {{ cleansing/latest_clean_wells }})),
    ('staging.OilPrice', (SELECT count(*) FROM {{ plans/price_staging_load }})),
    ('gold.Dim_Operator (Total)', (SELECT count(*) FROM dim_operator)),
    ('gold.Dim_Operator (Current)', (SELECT count(*) FROM dim_operator WHERE is_current)),
    ('gold.Dim_Operator (Expired)', (SELECT count(*) FROM dim_operator WHERE NOT is_current)),
    ('gold.Dim_Well (Total)', (SELECT count(*) FROM dim_well)),
    ('gold.Dim_Well (Current)', (SELECT count(*) FROM dim_well WHERE is_current)),
    ('gold.Dim_LicenceStatus', (SELECT count(*) FROM dim_licence_status)),
    ('gold.Dim_WellType', (SELECT count(*) FROM dim_well_type)),
    ('gold.Fact_OilPrice', (SELECT count(*) FROM fact_oil_price)),
    ('gold.Fact_WellSnapshot', (
        SELECT count(*) FROM well_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM well_snapshots)
    ))
) AS report (table_name, row_count)
