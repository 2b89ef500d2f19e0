-- uses: visit_rows
WITH readings AS (
    SELECT page_path, max(coalesce(percent_scrolled, 90)) FILTER (event_name = 'scroll') AS depth
    FROM visit_rows
    WHERE page_path IS NOT NULL
    GROUP BY user_pseudo_id, session_id, page_path
    HAVING bool_or(event_name = 'page_view')
)
SELECT page_path, count(*) AS readings,
    count(*) FILTER (depth >= 25) AS reached_25, count(*) FILTER (depth >= 50) AS reached_50,
    count(*) FILTER (depth >= 75) AS reached_75, count(*) FILTER (depth >= 90) AS reached_90
FROM readings
GROUP BY ALL
