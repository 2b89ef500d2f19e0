-- uses: period_rows, learning_stages
WITH reach AS (
    SELECT stage_order, funnel_stage, count(DISTINCT user_pseudo_id) AS people,
        count(DISTINCT session_id) AS ids
    FROM learning_stages
    LEFT JOIN period_rows ON event_name = stage_event AND len(event_params) > 0
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(lag(ids) OVER stages, 0) AS before, nullif(first(ids) OVER stages, 0) AS top
    FROM reach
    WINDOW stages AS (ORDER BY stage_order)
)
SELECT stage_order, funnel_stage, people AS users, ids AS sessions,
    sign(before - ids) * ((20000 * abs(before - ids) + before) // (2 * before)) / 100
        AS drop_off_from_prev_pct,
    (20000 * ids + top) // (2 * top) / 100 AS cumulative_conversion_pct
FROM compared
ORDER BY stage_order
