SELECT shard_date, count(*) AS events, coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    count(DISTINCT user_pseudo_id) AS users,
    min(event_timestamp) AS first_us, max(event_timestamp) AS last_us
FROM web_events
GROUP BY ALL
