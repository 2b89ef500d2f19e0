-- uses: event_rows
WITH counted AS (
    SELECT channel_group, date, count(DISTINCT session_id) AS ids
    FROM event_rows
    WHERE event_name = 'session_start' AND session_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT channel_group FROM counted),
        (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM counted)
), daily AS (
    SELECT channel_group, date, coalesce(ids, 0) AS sessions FROM grid NATURAL LEFT JOIN counted
)
SELECT *,
    if(count(*) OVER earlier = 28, avg(sessions) OVER earlier, NULL) AS baseline_mean,
    if(count(*) OVER earlier = 28, stddev_samp(sessions) OVER earlier, NULL) AS baseline_sd,
    (sessions - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
    (abs(z_score) > 3) IS TRUE AS anomalous
FROM daily
WINDOW earlier AS (
    PARTITION BY channel_group ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
