-- uses: trail_views, visit_facts
SELECT page_path, count(*) AS visits,
    count(*) FILTER (landing_page = page_path) AS landings,
    count(*) FILTER (exit_page = page_path) AS exits,
    count(*) FILTER (landing_page = page_path AND engagement_ms > 10000) AS engaged_landings,
    count(*) FILTER (landing_page = page_path AND cme_completions > 0) AS completing_landings
FROM (SELECT DISTINCT user_pseudo_id, session_id, page_path FROM trail_views)
NATURAL JOIN visit_facts
GROUP BY ALL
