-- uses: event_rows
WITH hosts AS (
    SELECT *,
        nullif(regexp_extract(lower(page_referrer), '^https?://([^/?#:]*)', 1), '')
            AS referrer_host,
        nullif(regexp_extract(lower(page_location), '^https?://([^/?#:]*)', 1), '') AS own_host
    FROM event_rows
    WHERE event_name = 'page_view' AND page_referrer != ''
)
SELECT referrer_host, count(*) AS page_views, count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_pseudo_id) AS users
FROM hosts
WHERE (referrer_host = own_host) IS NOT TRUE
GROUP BY ALL
