-- uses: visit_rows
SELECT user_pseudo_id, session_id, min(event_timestamp) AS start_us, max(event_timestamp) AS end_us,
    count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'add_to_cart') AS cme_starts,
    count(*) FILTER (event_name = 'purchase') AS cme_completions,
    count(*) FILTER (event_name = 'begin_checkout') AS pdf_downloads,
    sum(active_ms)::BIGINT AS engagement_ms,
    first(page_path ORDER BY event_timestamp, page_path)
        FILTER (event_name = 'page_view' AND page_path IS NOT NULL) AS landing_page,
    last(page_path ORDER BY event_timestamp, page_path)
        FILTER (event_name = 'page_view' AND page_path IS NOT NULL) AS exit_page,
    first(visit_rows.source ORDER BY event_timestamp, visit_rows.source, visit_rows.medium)
        FILTER (event_name = 'session_start') AS source,
    first(visit_rows.medium ORDER BY event_timestamp, visit_rows.source, visit_rows.medium)
        FILTER (event_name = 'session_start') AS medium
FROM visit_rows
WHERE event_timestamp IS NOT NULL
GROUP BY user_pseudo_id, session_id
