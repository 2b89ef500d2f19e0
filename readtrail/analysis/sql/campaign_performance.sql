-- uses: period_rows
WITH origins AS (
    SELECT user_pseudo_id, session_id, source, medium, campaign
    FROM period_rows
    WHERE event_name = 'session_start'
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, session_id
        ORDER BY event_timestamp NULLS LAST, source NULLS LAST, medium NULLS LAST,
            campaign NULLS LAST
    ) = 1
), totals AS (
    SELECT user_pseudo_id, session_id, sum(active_ms) AS ms,
        count(*) FILTER (event_name = 'add_to_cart') AS begun,
        count(*) FILTER (event_name = 'purchase') AS done
    FROM period_rows
    GROUP BY ALL
)
SELECT source, medium, campaign, count(*) AS visits, count(DISTINCT user_pseudo_id) AS users,
    count(*) FILTER (ms > 10000) AS engaged_visits, avg(ms) / 1000 AS avg_engagement_seconds,
    sum(begun)::BIGINT AS cme_starts, sum(done)::BIGINT AS cme_completions
FROM origins NATURAL JOIN totals
GROUP BY ALL
