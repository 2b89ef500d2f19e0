-- uses: sessions_daily, content_performance, event_funnel, traffic_source
SELECT 'v_sessions_daily' AS view_name,
    'date,sessions,engaged_sessions,engagement_rate_pct,avg_engagement_seconds,pdf_downloads,'
        || 'cme_completions,cme_starts,cme_completion_rate_pct' AS column_names,
    count(*) AS row_count, coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(engaged_sessions), 0)::BIGINT AS engaged_sessions
FROM sessions_daily
UNION ALL
SELECT 'v_content_performance',
    'page_path,content_category,page_views,unique_sessions,engaged_sessions,'
        || 'page_engagement_rate_pct,avg_time_on_page_sec,scroll_depth_75_rate_pct,pdf_downloads',
    count(*), coalesce(sum(unique_sessions), 0)::BIGINT, coalesce(sum(engaged_sessions), 0)::BIGINT
FROM content_performance
UNION ALL
SELECT 'v_event_funnel',
    'stage_order,funnel_stage,users,sessions,drop_off_from_prev_pct,cumulative_conversion_pct',
    count(*), sum(sessions)::BIGINT, NULL
FROM event_funnel
UNION ALL
SELECT 'v_traffic_source',
    'source,medium,channel_group,sessions,engaged_sessions,engagement_rate_pct,'
        || 'avg_engagement_seconds,cme_completions,cme_starts,cme_completion_rate_pct',
    count(*), coalesce(sum(sessions), 0)::BIGINT, coalesce(sum(engaged_sessions), 0)::BIGINT
FROM traffic_source
