-- uses: checked_lines AS web_events, event_rows
SELECT shard_date, status, count(*) AS line_count,
    (sum(active_ms) FILTER (status = 'accepted'))::BIGINT AS engagement_ms
FROM event_rows
GROUP BY ALL
