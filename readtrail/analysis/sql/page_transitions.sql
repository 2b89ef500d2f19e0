-- uses: trail_views
SELECT page_before AS from_page, page_path AS to_page, count(*) AS moves,
    count(DISTINCT (user_pseudo_id, session_id)) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY page_before) AS share
FROM trail_views
WHERE page_before != page_path
GROUP BY page_before, page_path
