-- uses: period_rows
SELECT session_id, count(DISTINCT user_pseudo_id) AS users, count(DISTINCT event_date) AS dates,
    count(*) FILTER (event_name = 'session_start') AS starts,
    count(DISTINCT (source, medium)) FILTER (event_name = 'session_start') AS origins,
    count(*) AS events
FROM period_rows
WHERE session_id IS NOT NULL
GROUP BY ALL
HAVING users > 1 OR dates > 1 OR starts != 1
