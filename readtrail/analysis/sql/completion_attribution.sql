-- uses: event_rows
WITH completions AS (
    SELECT DISTINCT user_pseudo_id AS learner, event_timestamp AS done_us
    FROM event_rows
    WHERE event_name = 'purchase' AND learner IS NOT NULL AND done_us IS NOT NULL
), touches AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, channel_group AS channel
    FROM event_rows
    WHERE event_name = 'session_start'
), credits AS (
    SELECT coalesce(channel, 'Unattributed') AS channel_group,
        row_number() OVER (PARTITION BY learner, done_us ORDER BY event_timestamp, channel)
            AS place,
        count(*) OVER (PARTITION BY learner, done_us) AS places
    FROM completions
    LEFT JOIN touches ON user_pseudo_id = learner
        AND done_us - event_timestamp BETWEEN 0 AND 720 * 3600000000
)
SELECT channel_group, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = places) AS last_touch, sum(1 / places) AS linear_credit
FROM credits
GROUP BY ALL
