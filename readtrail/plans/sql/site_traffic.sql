-- The traffic report of the last landed days, by the site's channel rules and threshold.
-- uses: recent_landed_rows AS period_rows, origin_totals
SELECT origin_totals.* REPLACE (coalesce(channel_rules.channel_group, 'Other') AS channel_group)
FROM origin_totals
LEFT JOIN channel_rules ON (match_source IS NULL OR match_source = source)
    AND (match_medium IS NULL OR match_medium = medium)
WHERE sessions >= 5
QUALIFY row_number() OVER (PARTITION BY source, medium ORDER BY rule_id) = 1
