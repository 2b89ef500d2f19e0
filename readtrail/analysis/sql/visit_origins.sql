-- uses: session_sources, user_session_engagement
SELECT user_pseudo_id, session_id, source, medium, campaign, count(*) AS starts, total_eng_ms
FROM session_sources NATURAL JOIN user_session_engagement
GROUP BY ALL
