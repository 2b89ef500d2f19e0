-- uses: recent_landed_rows AS period_rows, sessions_daily, event_funnel
-- uses: site_content AS content_performance, site_traffic AS traffic_source, report_figures
-- uses: overview_scorecards, overall_completion_rate, engagement_by_category, channel_share
SELECT report AS table_name, item, figure.medium,
    coalesce(page.content_category, origin.channel_group) AS label, metric, metric_value
FROM report_figures AS figure
LEFT JOIN content_performance AS page ON report = 'content_performance' AND item = page_path
LEFT JOIN traffic_source AS origin ON report = 'traffic_source'
    AND item IS NOT DISTINCT FROM source AND figure.medium IS NOT DISTINCT FROM origin.medium
UNION ALL BY NAME
SELECT 'overview_scorecards' AS table_name, *
FROM overview_scorecards UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL BY NAME
SELECT 'overall_completion_rate' AS table_name, *
FROM overall_completion_rate UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL BY NAME
SELECT 'engagement_by_category' AS table_name, content_category AS label, metric, metric_value
FROM engagement_by_category UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (engaged_sessions))
UNION ALL BY NAME
SELECT 'channel_share' AS table_name, channel_group AS label, metric, metric_value
FROM channel_share UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (sessions, share_pct))
