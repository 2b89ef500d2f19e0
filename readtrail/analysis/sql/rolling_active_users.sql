-- uses: active_days
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM active_days
)
SELECT day AS date,
    count(DISTINCT user_pseudo_id) FILTER (active_days.date = day) AS users_1d,
    count(DISTINCT user_pseudo_id) FILTER (active_days.date > day - 7) AS users_7d,
    count(DISTINCT user_pseudo_id) AS users_30d,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN active_days ON active_days.date BETWEEN day - 29 AND day
GROUP BY day
