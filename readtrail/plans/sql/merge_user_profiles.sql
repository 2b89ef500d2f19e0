-- uses: event_rows
SELECT user_pseudo_id, min(event_timestamp) AS first_us, max(event_timestamp) AS last_us,
    count(*) AS events, count(DISTINCT session_id) AS sessions,
    sum(active_ms)::BIGINT AS engagement_ms,
    count(*) FILTER (event_name = 'purchase') AS cme_completions,
    first(user_id ORDER BY event_timestamp DESC, user_id DESC)
        FILTER (user_id IS NOT NULL AND event_timestamp IS NOT NULL) AS latest_user_id
FROM event_rows
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
