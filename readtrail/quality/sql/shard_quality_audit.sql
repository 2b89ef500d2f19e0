-- uses: event_rows
WITH calendar AS (
    SELECT unnest(generate_series(
        strptime(min(shard_date), '%Y%m%d'), strptime(max(shard_date), '%Y%m%d'), INTERVAL 1 DAY
    ))::DATE AS day
    FROM web_events
), originals AS (
    SELECT shard_date, count(*) AS originals FROM (SELECT DISTINCT * FROM web_events) GROUP BY ALL
), delivered AS (
    SELECT * RENAME (shard_date AS shard) FROM event_rows NATURAL JOIN originals
)
SELECT strftime(day, '%Y%m%d') AS shard_date, count(shard) AS events,
    count(shard) - coalesce(max(originals), 0) AS repeated_events,
    count(shard) FILTER (date < day) AS late_events,
    max(day - date) FILTER (date < day) AS max_delay_days,
    count(shard) - count(date) AS bad_dates,
    count(shard) - count(user_pseudo_id) AS no_user,
    count(shard) - count(shard) FILTER (len(event_params) > 0) AS no_params,
    count(shard) - count(session_id) AS no_session_id
FROM calendar LEFT JOIN delivered ON shard = strftime(day, '%Y%m%d')
GROUP BY day
