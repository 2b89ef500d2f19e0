-- uses: visit_rows
WITH viewed AS (
    SELECT user_pseudo_id, session_id, min(event_timestamp) AS reached, NULL::BIGINT AS wait
    FROM visit_rows
    WHERE event_name = 'page_view' AND contains(page_path, '/cme/') AND event_timestamp IS NOT NULL
    GROUP BY ALL
), begun AS (
    SELECT user_pseudo_id, session_id, min(event_timestamp) AS reached,
        min(event_timestamp - viewed.reached) AS wait
    FROM viewed NATURAL JOIN visit_rows
    WHERE event_name = 'add_to_cart' AND event_timestamp >= viewed.reached
    GROUP BY ALL
), done AS (
    SELECT user_pseudo_id, session_id, min(event_timestamp) AS reached,
        min(event_timestamp - begun.reached) AS wait
    FROM begun NATURAL JOIN visit_rows
    WHERE event_name = 'purchase' AND event_timestamp >= begun.reached
    GROUP BY ALL
), stages (stage_order, visits, users, wait) AS (
    SELECT 1::BIGINT, count(*), count(DISTINCT user_pseudo_id), avg(wait) FROM viewed
    UNION ALL SELECT 2, count(*), count(DISTINCT user_pseudo_id), avg(wait) FROM begun
    UNION ALL SELECT 3, count(*), count(DISTINCT user_pseudo_id), avg(wait) FROM done
)
SELECT stage_order, visits, users,
    100 - 100 * visits / nullif(lag(visits) OVER (ORDER BY stage_order), 0)
        AS drop_off_from_prev_pct,
    wait / 1e6 AS avg_seconds_from_prev
FROM stages
ORDER BY stage_order
