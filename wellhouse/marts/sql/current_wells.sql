-- The newest current version of each well.
SELECT * FROM dim_well WHERE is_current QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY well_sk DESC) = 1
