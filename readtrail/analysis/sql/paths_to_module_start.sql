-- uses: trail_views
WITH begun AS (
    SELECT user_pseudo_id, session_id,
        min(event_timestamp) FILTER (event_name = 'add_to_cart') AS start_us,
        max(event_timestamp) FILTER (event_name = 'purchase') >= start_us AS completed
    FROM visit_rows
    GROUP BY user_pseudo_id, session_id
    HAVING start_us IS NOT NULL
), trails AS (
    SELECT user_pseudo_id, session_id, completed,
        list(page_path ORDER BY event_timestamp, page_path)
            FILTER (event_timestamp <= start_us AND page_path IS DISTINCT FROM page_before) AS trail
    FROM begun NATURAL LEFT JOIN trail_views
    GROUP BY ALL
)
SELECT trail[-3] AS third_last_page, trail[-2] AS second_last_page, trail[-1] AS last_page,
    count(*) AS visits, count(*) FILTER (completed) AS completed_visits
FROM trails
GROUP BY ALL
