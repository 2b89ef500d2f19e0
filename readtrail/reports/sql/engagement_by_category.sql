-- uses: content_performance
SELECT content_category, sum(engaged_sessions)::BIGINT AS engaged_sessions
FROM content_performance
GROUP BY ALL
ORDER BY 2 DESC, 1
