-- uses: event_rows
WITH viewed AS (
    SELECT page_path, count(*) AS page_views, count(DISTINCT session_id) AS sessions
    FROM event_rows
    WHERE event_name = 'page_view' AND page_path IS NOT NULL
    GROUP BY ALL
)
SELECT page_path, rule_id, coalesce(content_category, 'Other') AS content_category, page_views,
    sessions
FROM viewed LEFT JOIN category_rules ON contains(page_path, path_fragment)
QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY rule_id) = 1
