-- uses: visit_rows
WITH seen AS (
    SELECT user_pseudo_id, session_id, page_path, count(*) OVER (PARTITION BY page_path) AS visits
    FROM visit_rows
    WHERE event_name = 'page_view' AND page_path IS NOT NULL
    GROUP BY user_pseudo_id, session_id, page_path
), shared AS (
    SELECT a.page_path AS page_a, b.page_path AS page_b, count(*) AS visits_both,
        a.visits AS visits_a, b.visits AS visits_b
    FROM seen AS a JOIN seen AS b USING (user_pseudo_id, session_id)
    WHERE a.page_path < b.page_path
    GROUP BY ALL
)
SELECT *,
    visits_both * (SELECT count(DISTINCT (user_pseudo_id, session_id)) FROM seen)
        / (visits_a * visits_b)
        AS lift
FROM shared
WHERE visits_both >= 3
