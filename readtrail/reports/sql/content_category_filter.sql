-- uses: content_table_pages
SELECT row_number() OVER (ORDER BY engaged_sessions DESC, page_path) AS row_position,
    * EXCLUDE (table_page, row_position),
    (sum(engaged_sessions) OVER (PARTITION BY content_category))::BIGINT
        AS category_engaged_sessions
FROM content_table_pages
WHERE content_category IN ('CME Module', 'Clinical Journal')
ORDER BY 1
