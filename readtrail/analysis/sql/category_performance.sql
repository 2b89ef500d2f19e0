-- uses: period_rows
WITH reading AS (
    SELECT period_rows.*, coalesce(content_category, 'Other') AS category,
        sum(active_ms) OVER (PARTITION BY category, session_id) AS session_ms
    FROM period_rows LEFT JOIN content_taxonomy USING (page_path)
    WHERE event_name IN ('page_view', 'scroll', 'begin_checkout', 'user_engagement')
        AND page_location IS NOT NULL AND session_id IS NOT NULL
)
SELECT category AS content_category, count(DISTINCT page_path) AS pages,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(DISTINCT user_pseudo_id) AS users, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (session_ms > 10000) AS engaged_sessions,
    count(DISTINCT session_id) FILTER (event_name = 'begin_checkout') AS download_sessions
FROM reading
GROUP BY ALL
