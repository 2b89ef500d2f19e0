-- uses: corrected_events AS web_events, event_rows
SELECT shard_date, exported_at AT TIME ZONE 'UTC' AS exported_at,
    coalesce(before, 0) AS events_before,
    count(*) AS events, count(DISTINCT session_id) AS sessions,
    sum(active_ms)::BIGINT AS engagement_ms
FROM event_rows
LEFT JOIN (SELECT shard_date, count(*) AS before FROM main.web_events GROUP BY ALL)
    USING (shard_date)
GROUP BY ALL
