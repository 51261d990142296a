SELECT snapshot_date, snapshot_sk, s.well_id, count(d.well_sk) OVER snapshot_row AS valid_versions,
    d.well_sk, d.well_stat_code, d.licensee_code, licence_status_sk
FROM well_snapshots s
LEFT JOIN dim_licence_status USING (licence_status)
LEFT JOIN dim_well d ON d.well_id = s.well_id AND effective_from <= snapshot_date
    AND coalesce(effective_to, DATE 'infinity') > snapshot_date
WINDOW snapshot_row AS (PARTITION BY snapshot_date, snapshot_sk)
QUALIFY row_number() OVER (snapshot_row ORDER BY d.well_sk DESC) = 1
