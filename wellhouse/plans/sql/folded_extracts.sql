-- The registry rows with the text that the versioned dimensions compare in upper case, without trailing spaces.
-- A mode is typed first, and then set off by a space, so that folding cannot turn it into the marker for none.
SELECT * REPLACE (
    translate(rtrim(uwi_display_format, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS uwi_display_format,
    translate(rtrim(operator_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS operator_code,
    translate(rtrim(licensee_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS licensee_code,
    translate(rtrim(well_stat_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS well_stat_code,
    ' ' || translate(
        nullif(rtrim(mode_short_desc, ' '), 'N/A'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS mode_short_desc
)
FROM main.well_extracts
