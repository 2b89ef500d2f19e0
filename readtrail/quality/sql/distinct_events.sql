-- Each distinct event once, in the first shard that delivered it.
SELECT * EXCLUDE (shard_date), min(shard_date) AS shard_date, count(*) AS copies
FROM main.web_events
GROUP BY ALL
