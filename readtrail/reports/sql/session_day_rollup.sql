-- uses: period_rows
SELECT date, session_id, user_pseudo_id, sum(active_ms)::BIGINT AS engagement_ms,
    count(*) FILTER (event_name = 'begin_checkout') AS pdf_downloads,
    count(*) FILTER (event_name = 'purchase') AS cme_completions,
    count(*) FILTER (event_name = 'add_to_cart') AS cme_starts
FROM period_rows
WHERE session_id IS NOT NULL
GROUP BY ALL
