-- The shards of the 30 days that end on the default reporting day.
SELECT * FROM main.web_events WHERE shard_date >= '20210102' AND shard_date <= '20210131'
