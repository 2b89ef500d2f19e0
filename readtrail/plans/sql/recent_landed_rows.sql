-- Those events with all derived fields.
-- uses: recent_landed_events AS web_events, event_rows
SELECT * FROM event_rows
