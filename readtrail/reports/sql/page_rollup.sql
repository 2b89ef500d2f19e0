-- uses: page_session_rollup
WITH totals AS (
    SELECT page_path, sum(page_views) AS views, count(*) AS ids,
        count(*) FILTER (engagement_ms > 10000) AS engaged,
        sum(engagement_ms) AS ms, count(engagement_ms) AS timed,
        count(*) FILTER (scrolled) AS scrolling, count(*) FILTER (downloaded) AS downloading
    FROM page_session_rollup
    GROUP BY ALL
)
SELECT page_path, path_category AS content_category, views::BIGINT AS page_views,
    ids AS unique_sessions, engaged AS engaged_sessions,
    (20000 * engaged + ids) // (2 * ids) / 100 AS page_engagement_rate_pct,
    sign(ms) * ((abs(ms) + 50 * timed) // (100 * timed)) / 10 AS avg_time_on_page_sec,
    (20000 * scrolling + ids) // (2 * ids) / 100 AS scroll_depth_75_rate_pct,
    downloading AS pdf_downloads
FROM totals
JOIN (SELECT DISTINCT page_path, path_category FROM period_rows) USING (page_path)
