-- uses: session_sources, session_metrics
SELECT session_id, source, medium, count(*) AS starts, engagement_ms, cme_completions, cme_starts
FROM session_sources NATURAL JOIN session_metrics
GROUP BY ALL
