-- uses: traffic_source
SELECT channel_group, ids::BIGINT AS sessions,
    (20000 * ids + total) // (2 * total) / 100 AS share_pct
FROM (
    SELECT channel_group, sum(sessions) AS ids, sum(sum(sessions)) OVER () AS total
    FROM traffic_source
    GROUP BY channel_group
)
ORDER BY ids DESC, channel_group
