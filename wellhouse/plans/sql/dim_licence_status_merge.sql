-- New keys are null.
SELECT licence_status_sk, licence_status, NULL::DATE AS added_on FROM dim_licence_status
UNION ALL
SELECT NULL, licence_status, min(run_date)
FROM {{ cleansing/clean_wells }} ANTI JOIN dim_licence_status USING (licence_status)
WHERE licence_status IS NOT NULL
GROUP BY licence_status
