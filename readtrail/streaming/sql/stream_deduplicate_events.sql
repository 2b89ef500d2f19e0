-- uses: distinct_events AS web_events, event_rows
SELECT event_date, event_name, count(*) AS events, sum(active_ms)::BIGINT AS engagement_ms
FROM event_rows
GROUP BY ALL
