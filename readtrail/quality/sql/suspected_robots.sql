WITH loads AS (
    SELECT user_pseudo_id, event_timestamp,
        count(*) OVER (
            PARTITION BY user_pseudo_id ORDER BY event_timestamp RANGE 59999999 PRECEDING
        ) AS recent
    FROM web_events
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_pseudo_id, event_timestamp
)
SELECT user_pseudo_id, count(*) AS loads, max(recent) AS peak_loads,
    first(event_timestamp ORDER BY recent DESC, event_timestamp) AS peak_end_us,
    max(recent) >= 30 AS suspected
FROM loads
GROUP BY ALL
