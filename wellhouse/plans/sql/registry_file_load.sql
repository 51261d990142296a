WITH lines AS (
    SELECT line_id, file_name, string_split(regexp_replace(line_text, '\r\z', ''), chr(9)) AS parts
    FROM registry_lines
), judged AS (
    SELECT *, CASE WHEN len(parts) = 24 THEN [nullif(part, '') FOR part IN parts] END AS f
    FROM lines
    WHERE parts <> [''] AND parts[1] <> 'UWI_DISPLAY_FORMAT'
)
SELECT line_id, file_name, len(parts)::INTEGER AS field_count, f IS NULL AS is_malformed,
    f[1] AS uwi_display_format, f[2] AS key_list_of_wells, f[3] AS update_flag, f[4] AS well_name,
    f[5] AS field_code, f[6] AS pool_code, f[7] AS os_area_code, f[8] AS os_dep_code,
    f[9] AS license_no, f[10] AS licence_status, f[11] AS license_issue_date, f[12] AS licensee_code,
    f[13] AS agent_code, f[14] AS operator_code, f[15] AS fin_drl_date, f[16] AS well_total_depth,
    f[17] AS well_stat_code, f[18] AS well_stat_date, f[19] AS fluid_short_desc, f[20] AS mode_short_desc,
    f[21] AS type_short_desc, f[22] AS structure_short_desc, f[23] AS scheme_type, f[24] AS scheme_sub_type
FROM judged
