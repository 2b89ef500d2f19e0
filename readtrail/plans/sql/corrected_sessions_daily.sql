-- The daily report of the corrected log.
-- uses: corrected_events AS web_events, sessions_daily
SELECT * FROM sessions_daily
