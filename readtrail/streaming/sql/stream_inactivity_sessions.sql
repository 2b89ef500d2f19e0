-- uses: event_rows
WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS pause
    FROM event_rows
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS number
    FROM pauses
)
SELECT user_pseudo_id, min(event_timestamp) AS start_us, max(event_timestamp) AS end_us,
    count(*) AS events, count(*) FILTER (event_name = 'page_view') AS page_views,
    sum(active_ms)::BIGINT AS engagement_ms
FROM numbered
GROUP BY user_pseudo_id, number
