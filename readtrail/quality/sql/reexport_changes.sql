-- uses: latest_reexports
WITH delivered AS (SELECT * EXCLUDE (exported_at) FROM latest_reexports),
stored AS (SELECT * FROM web_events WHERE shard_date IN (SELECT shard_date FROM delivered)),
fates AS (
    SELECT *, 'kept' AS fate FROM (FROM stored INTERSECT ALL FROM delivered)
    UNION ALL SELECT *, 'added' FROM (FROM delivered EXCEPT ALL FROM stored)
    UNION ALL SELECT *, 'removed' FROM (FROM stored EXCEPT ALL FROM delivered)
)
SELECT shard_date, event_name, count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'removed') AS removed
FROM fates
GROUP BY ALL
