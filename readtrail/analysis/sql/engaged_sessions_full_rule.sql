-- uses: period_rows
SELECT user_pseudo_id, session_id, sum(active_ms)::BIGINT AS total_eng_ms,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS conversions,
    (total_eng_ms > 10000) IS TRUE AS engaged_by_time,
    engaged_by_time OR page_views > 1 OR conversions > 0 AS engaged,
    bool_or(session_engaged = 1) IS TRUE AS collector_engaged
FROM period_rows
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id
