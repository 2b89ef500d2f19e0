-- uses: content_performance
SELECT page_path, content_category, avg_time_on_page_sec, scroll_depth_75_rate_pct, unique_sessions
FROM content_performance
