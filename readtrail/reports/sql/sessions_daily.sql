-- uses: session_day_rollup
WITH totals AS (
    SELECT date, count(DISTINCT session_id) AS ids,
        count(DISTINCT session_id) FILTER (engagement_ms > 10000) AS engaged,
        sum(engagement_ms) AS ms, count(engagement_ms) AS timed,
        sum(pdf_downloads) AS downloads, sum(cme_completions) AS done, sum(cme_starts) AS begun
    FROM session_day_rollup
    GROUP BY ALL
)
SELECT date, ids AS sessions, engaged AS engaged_sessions,
    (20000 * engaged + ids) // (2 * ids) / 100 AS engagement_rate_pct,
    sign(ms) * ((abs(ms) + 50 * timed) // (100 * timed)) / 10 AS avg_engagement_seconds,
    downloads::BIGINT AS pdf_downloads, done::BIGINT AS cme_completions,
    begun::BIGINT AS cme_starts,
    (20000 * done + begun) // nullif(2 * begun, 0) / 100 AS cme_completion_rate_pct
FROM totals
ORDER BY date NULLS FIRST
