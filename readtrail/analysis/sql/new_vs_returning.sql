-- uses: visit_rows
WITH visits AS (
    SELECT min(date) AS date, sum(active_ms) AS ms,
        count(*) FILTER (event_name = 'purchase') AS done,
        CASE sign(min(session_number) - 1)
            WHEN 0 THEN 'new' WHEN 1 THEN 'returning' ELSE 'unknown' END
            AS visitor_type
    FROM visit_rows
    GROUP BY user_pseudo_id, session_id
)
SELECT date, visitor_type, count(*) AS visits, count(*) FILTER (ms > 10000) AS engaged_visits,
    avg(ms) / 1000 AS avg_engagement_seconds, sum(done)::BIGINT AS cme_completions
FROM visits
GROUP BY ALL
