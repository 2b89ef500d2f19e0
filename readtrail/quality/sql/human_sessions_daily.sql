-- The daily report without repeated rows and robots.
-- uses: human_period_events AS web_events, sessions_daily
SELECT * FROM sessions_daily
