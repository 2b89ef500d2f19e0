-- uses: event_rows
WITH viewed AS (
    SELECT page_path AS page, count(*) AS views, max(shard_date) AS last_shard
    FROM event_rows
    WHERE event_name = 'page_view' AND page_path IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(page, page_path) AS page_path,
    CASE WHEN page IS NULL THEN 'unviewed'
         WHEN content_taxonomy.page_path IS NULL THEN 'uncatalogued'
         WHEN content_category IS NULL THEN 'unlabelled'
         ELSE 'catalogued' END AS status,
    content_category, coalesce(views, 0) AS page_views, last_shard
FROM viewed FULL JOIN content_taxonomy ON page = page_path
