-- Every raw registry row with its numeric depth and its verdict; a null reason means clean.
SELECT *,
    CASE
        WHEN coalesce(trim(uwi_display_format, ' '), '') = '' THEN 'NULL_UWI'
        WHEN length(rtrim(license_issue_date, ' ')) <> 8 THEN 'INVALID_DATE'
        WHEN depth < 0 THEN 'NEGATIVE_DEPTH'
        WHEN license_issue_date IS NULL OR depth IS NULL THEN 'OTHER'
    END AS reject_reason
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(well_total_depth, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(round(try_cast(trim(well_total_depth) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
        END AS depth
    FROM well_extracts
)
