WITH pages AS (
    SELECT run_date, series_code, count(*) AS page_count, count(*) FILTER (elements IS NULL) AS unreadable_pages,
        max(CASE WHEN regexp_full_match(total, '[0-9]{1,18}') THEN total::BIGINT END) AS announced_total
    FROM {{ sources/parsed_pages }}
    GROUP BY run_date, series_code
)
SELECT run_date, series_code, page_count, unreadable_pages, count(record_no) AS records,
    count(DISTINCT period) AS distinct_periods, announced_total,
    coalesce(distinct_periods >= announced_total, false) AS is_complete
FROM pages LEFT JOIN {{ sources/page_records }} USING (run_date, series_code)
GROUP BY run_date, series_code, page_count, unreadable_pages, announced_total
