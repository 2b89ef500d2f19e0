-- The timed page views of visits, each with the page before it.
-- uses: visit_rows
SELECT user_pseudo_id, session_id, event_timestamp, page_path,
    lag(page_path) OVER (
        PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, page_path
    ) AS page_before
FROM visit_rows
WHERE event_name = 'page_view' AND page_path IS NOT NULL AND event_timestamp IS NOT NULL
