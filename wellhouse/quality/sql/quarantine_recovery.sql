WITH judged AS MATERIALIZED {{ cleansing/judged_wells }},
rejected AS (
    SELECT uwi_display_format AS well_id, min(run_date) AS first_rejected, max(run_date) AS last_rejected,
        count(DISTINCT run_date) AS rejected_runs, last(reject_reason ORDER BY run_date, row_id) AS last_reason
    FROM judged
    WHERE reject_reason IN ('INVALID_DATE', 'NEGATIVE_DEPTH')
    GROUP BY uwi_display_format
)
SELECT *, (
    SELECT min(run_date) FROM judged
    WHERE reject_reason IS NULL AND uwi_display_format = well_id AND run_date > last_rejected
) AS recovered_on
FROM rejected
