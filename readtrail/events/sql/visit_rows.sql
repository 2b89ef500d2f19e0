-- The events that belong to a visit.
-- uses: event_rows
SELECT * FROM event_rows WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
