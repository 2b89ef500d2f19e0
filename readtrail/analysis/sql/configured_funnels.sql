-- uses: period_rows
WITH reach AS (
    SELECT stage_id, funnel_name, stage_label, count(DISTINCT user_pseudo_id) AS people,
        count(DISTINCT session_id) AS ids
    FROM funnel_stages
    LEFT JOIN period_rows ON period_rows.event_name = funnel_stages.event_name
        AND len(event_params) > 0 AND (path_fragment IS NULL OR contains(page_path, path_fragment))
    GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER stages AS stage_order,
        nullif(lag(ids) OVER stages, 0) AS before, nullif(first(ids) OVER stages, 0) AS top
    FROM reach
    WINDOW stages AS (PARTITION BY funnel_name ORDER BY stage_id)
)
SELECT funnel_name, stage_order, stage_label, people AS users, ids AS sessions,
    sign(before - ids) * ((20000 * abs(before - ids) + before) // (2 * before)) / 100
        AS drop_off_from_prev_pct,
    (20000 * ids + top) // (2 * top) / 100 AS cumulative_conversion_pct
FROM compared
