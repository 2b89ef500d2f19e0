-- uses: overview_scorecards, sessions_time_series, content_table_pages, engagement_by_category
-- uses: time_vs_scroll, funnel_steps, overall_completion_rate, funnel_detail
-- uses: channel_share, traffic_heat_table
SELECT 'overview_scorecards' AS chart, count(*) AS row_count FROM overview_scorecards
UNION ALL SELECT 'sessions_time_series', count(*) FROM sessions_time_series
UNION ALL SELECT 'content_table_pages', count(*) FROM content_table_pages
UNION ALL SELECT 'engagement_by_category', count(*) FROM engagement_by_category
UNION ALL SELECT 'time_vs_scroll', count(*) FROM time_vs_scroll
UNION ALL SELECT 'funnel_steps', count(*) FROM funnel_steps
UNION ALL SELECT 'overall_completion_rate', count(*) FROM overall_completion_rate
UNION ALL SELECT 'funnel_detail', count(*) FROM funnel_detail
UNION ALL SELECT 'channel_share', count(*) FROM channel_share
UNION ALL SELECT 'traffic_heat_table', count(*) FROM traffic_heat_table
