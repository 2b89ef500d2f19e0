-- uses: period_rows, learning_stages
WITH segmented AS (
    SELECT unnest(['platform', 'device', 'browser', 'country']) AS dimension,
        unnest([platform, device.category, device.browser, geo.country]) AS segment,
        event_name, user_pseudo_id, session_id
    FROM period_rows
    WHERE len(event_params) > 0 AND event_name IN (SELECT stage_event FROM learning_stages)
), reach AS (
    SELECT dimension, segment, stage_order,
        count(DISTINCT user_pseudo_id) FILTER (event_name = stage_event) AS people,
        count(DISTINCT session_id) FILTER (event_name = stage_event) AS ids
    FROM segmented, learning_stages
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(lag(ids) OVER stages, 0) AS before, nullif(first(ids) OVER stages, 0) AS top
    FROM reach
    WINDOW stages AS (PARTITION BY dimension, segment ORDER BY stage_order)
)
SELECT dimension, segment, stage_order, people AS users, ids AS sessions,
    sign(before - ids) * ((20000 * abs(before - ids) + before) // (2 * before)) / 100
        AS drop_off_from_prev_pct,
    (20000 * ids + top) // (2 * top) / 100 AS cumulative_conversion_pct
FROM compared
