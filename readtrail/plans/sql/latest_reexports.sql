-- The rows of each day's most recent re-export.
SELECT * FROM reexported_events
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY shard_date)
