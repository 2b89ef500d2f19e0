-- uses: content_performance
SELECT report.* REPLACE (coalesce(content_taxonomy.content_category, 'Other') AS content_category)
FROM content_performance AS report
LEFT JOIN content_taxonomy USING (page_path)
ORDER BY engaged_sessions DESC, page_path
