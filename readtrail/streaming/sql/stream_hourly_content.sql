-- uses: event_rows
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
    coalesce(content_category, 'Other') AS content_category, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'begin_checkout') AS pdf_downloads,
    count(*) FILTER (event_name = 'add_to_cart') AS cme_starts,
    count(*) FILTER (event_name = 'purchase') AS cme_completions,
    sum(active_ms)::BIGINT AS engagement_ms
FROM event_rows LEFT JOIN content_taxonomy USING (page_path)
WHERE event_timestamp IS NOT NULL AND page_location IS NOT NULL
GROUP BY ALL
