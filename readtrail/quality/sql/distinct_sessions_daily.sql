-- The daily report without repeated rows.
-- uses: distinct_period_events AS web_events, sessions_daily
SELECT * FROM sessions_daily
