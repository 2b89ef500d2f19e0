-- The log as it stood at the end of 2020.
SELECT * FROM main.web_events WHERE shard_date <= '20201231'
