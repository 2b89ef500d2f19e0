-- uses: traffic_source
SELECT channel_group, * EXCLUDE (channel_group, engaged_sessions, cme_starts)
FROM traffic_source
ORDER BY sessions DESC, source NULLS FIRST, medium NULLS FIRST
