-- Those events, without the ones of suspected robots.
-- uses: distinct_period_events AS web_events, suspected_robots
SELECT * FROM web_events ANTI JOIN (FROM suspected_robots WHERE suspected) USING (user_pseudo_id)
