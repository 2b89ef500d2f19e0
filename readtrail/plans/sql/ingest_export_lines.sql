-- uses: checked_lines AS web_events, event_rows
SELECT line_id, shard_date, status, event_name, event_timestamp, user_pseudo_id, session_id,
    page_location, coalesce(len(event_params), 0) AS param_entries
FROM event_rows
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, shard_date, status FROM event_rows WHERE status != 'accepted'
