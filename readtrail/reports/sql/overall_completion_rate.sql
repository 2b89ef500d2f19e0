-- uses: sessions_daily
SELECT done AS cme_completions, begun AS cme_starts,
    (2000 * done + begun) // nullif(2 * begun, 0) / 10 AS cme_completion_rate_pct
FROM (
    SELECT coalesce(sum(cme_completions), 0)::BIGINT AS done,
        coalesce(sum(cme_starts), 0)::BIGINT AS begun
    FROM sessions_daily
)
