-- uses: sessions_daily
SELECT sum(sessions)::BIGINT AS total_sessions, sum(engaged_sessions)::BIGINT AS engaged_sessions,
    (2 * sum((100 * engagement_rate_pct)::BIGINT) + count(*)) // (2 * count(*)) / 100
        AS avg_engagement_rate_pct,
    sum(cme_completions)::BIGINT AS cme_completions
FROM sessions_daily
