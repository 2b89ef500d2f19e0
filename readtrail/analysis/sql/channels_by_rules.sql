-- uses: event_rows
WITH origins AS (
    SELECT source, medium, count(*) AS starts, count(DISTINCT session_id) AS sessions
    FROM event_rows
    WHERE event_name = 'session_start'
    GROUP BY ALL
)
SELECT source, medium, rule_id, coalesce(channel_group, 'Other') AS channel_group, starts, sessions
FROM origins
LEFT JOIN channel_rules ON (match_source IS NULL OR match_source = source)
    AND (match_medium IS NULL OR match_medium = medium)
QUALIFY row_number() OVER (PARTITION BY source, medium ORDER BY rule_id) = 1
