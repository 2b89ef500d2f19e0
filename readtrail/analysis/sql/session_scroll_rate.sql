-- uses: period_rows
SELECT count(DISTINCT (user_pseudo_id, session_id)) AS visits,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (event_name = 'scroll') AS scrolled_visits,
    (20000 * scrolled_visits + visits) // nullif(2 * visits, 0) / 100 AS scroll_rate_pct
FROM period_rows
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
