WITH recent AS (
    SELECT * FROM web_events
    WHERE strptime(shard_date, '%Y%m%d') + INTERVAL 60 DAY
        > (SELECT strptime(max(shard_date), '%Y%m%d') FROM web_events)
), judged AS (
    SELECT *,
        user_pseudo_id IN (SELECT user_pseudo_id FROM recent) IS TRUE AS keeps_cookie,
        user_id IN (SELECT user_id FROM recent) IS TRUE AS keeps_login
    FROM web_events
)
SELECT shard_date, count(*) AS events,
    count(DISTINCT user_pseudo_id) FILTER (keeps_cookie) AS users,
    count(DISTINCT user_id) FILTER (keeps_login) AS logins,
    count(user_pseudo_id) FILTER (NOT keeps_cookie) AS cleared_cookie_events,
    count(user_id) FILTER (NOT keeps_login) AS cleared_login_events
FROM judged
GROUP BY shard_date
