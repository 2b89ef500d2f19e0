-- uses: event_rows
SELECT grouping(platform, device_category, country)::BIGINT AS rolled_up,
    platform, device_category, country, count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users, count(DISTINCT session_id) AS sessions,
    sum(active_ms)::BIGINT AS engagement_ms,
    count(*) FILTER (event_name = 'purchase') AS cme_completions
FROM (SELECT *, device.category AS device_category, geo.country AS country FROM event_rows)
GROUP BY CUBE (platform, device_category, country)
HAVING count(*) > 0
