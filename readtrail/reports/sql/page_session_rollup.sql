-- uses: period_rows
SELECT page_path, session_id, count(*) FILTER (event_name = 'page_view') AS page_views,
    sum(active_ms)::BIGINT AS engagement_ms,
    bool_or(event_name = 'scroll') AS scrolled, bool_or(event_name = 'begin_checkout') AS downloaded
FROM period_rows
WHERE event_name IN ('page_view', 'scroll', 'begin_checkout', 'user_engagement')
    AND page_location IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
