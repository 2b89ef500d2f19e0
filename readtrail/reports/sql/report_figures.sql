-- Every figure of the four reports as one long table.
-- uses: sessions_daily, content_performance, event_funnel, traffic_source
SELECT 'sessions_daily' AS report, date::VARCHAR AS item, NULL AS medium, metric, metric_value
FROM sessions_daily UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (date))))
UNION ALL
SELECT 'content_performance', page_path, NULL, metric, metric_value
FROM content_performance UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (page_path, content_category)))
)
UNION ALL
SELECT 'event_funnel', funnel_stage, NULL, metric, metric_value
FROM event_funnel UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (stage_order, funnel_stage)))
)
UNION ALL
SELECT 'traffic_source', source, medium, metric, metric_value
FROM traffic_source UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (source, medium, channel_group)))
)
