-- uses: learning_stages
SELECT user_pseudo_id, max(stage_order) AS furthest_stage,
    min(event_timestamp) FILTER (stage_order = 1) AS first_view_us,
    max(event_timestamp) FILTER (stage_order = 2) AS last_start_us,
    max(event_timestamp) FILTER (stage_order = 3) AS last_completion_us,
    last_start_us IS NOT NULL AND (last_completion_us >= last_start_us) IS NOT TRUE AS in_progress
FROM web_events JOIN learning_stages ON event_name = stage_event
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_pseudo_id
