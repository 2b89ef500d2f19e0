-- The events delivered in the default reporting period.
-- uses: event_rows
SELECT * FROM event_rows WHERE shard_date >= '20201101' AND shard_date <= '20210131'
