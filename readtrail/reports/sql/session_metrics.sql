-- uses: session_day_rollup
SELECT session_id, sum(engagement_ms)::BIGINT AS engagement_ms,
    sum(cme_completions)::BIGINT AS cme_completions, sum(cme_starts)::BIGINT AS cme_starts
FROM session_day_rollup
GROUP BY ALL
