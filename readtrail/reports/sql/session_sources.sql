-- uses: period_rows
SELECT user_pseudo_id, session_id, date, source, medium, campaign, channel_group
FROM period_rows
WHERE event_name = 'session_start'
