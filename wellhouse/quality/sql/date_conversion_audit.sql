WITH dates AS (
    SELECT run_date, licence_issue_date,
        unnest(['license_issue_date', 'fin_drl_date', 'well_stat_date']) AS column_name,
        unnest(raw_dates) AS raw,
        unnest([licence_issue_date, fin_drl_date, well_stat_date]) AS converted
    FROM {{ cleansing/clean_wells }}
)
SELECT run_date, column_name,
    count(*) FILTER (trim(ifnull(raw, ''), ' ') = '') AS missing_rows,
    count(*) FILTER (trim(raw, ' ') <> '' AND converted IS NULL) AS unreadable_rows,
    count(*) FILTER (converted > run_date) AS future_rows,
    count(*) FILTER (converted <= run_date AND converted < licence_issue_date) AS before_issue_rows,
    count(*) - missing_rows - unreadable_rows - future_rows - before_issue_rows AS sound_rows
FROM dates
GROUP BY run_date, column_name
