-- The log once re-exported days have replaced their shards.
-- uses: latest_reexports
SELECT * FROM main.web_events WHERE shard_date NOT IN (SELECT shard_date FROM latest_reexports)
UNION ALL BY NAME
SELECT * FROM latest_reexports
