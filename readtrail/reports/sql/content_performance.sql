-- uses: page_rollup
SELECT * FROM page_rollup
WHERE unique_sessions >= 10
ORDER BY engaged_sessions DESC, page_path
LIMIT 50
