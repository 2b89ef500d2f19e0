-- uses: distinct_events AS web_events, event_rows
SELECT shard_date, event_name, event_timestamp, user_pseudo_id, session_id, copies FROM event_rows
