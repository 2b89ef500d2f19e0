-- uses: content_performance
SELECT (row_position - 1) // 20 AS table_page, row_position, content_category, page_path,
    unique_sessions, engaged_sessions, page_engagement_rate_pct, avg_time_on_page_sec, pdf_downloads
FROM (
    SELECT *, row_number() OVER (ORDER BY engaged_sessions DESC, page_path) AS row_position
    FROM content_performance
)
ORDER BY row_position
