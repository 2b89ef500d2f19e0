-- Each distinct event of the default reporting period once.
SELECT * EXCLUDE (shard_date), min(shard_date) AS shard_date
FROM (FROM main.web_events WHERE shard_date >= '20201101' AND shard_date <= '20210131')
GROUP BY ALL
