-- uses: named_events
SELECT date, make_timestamp(event_timestamp) AS event_time, domain_event, user_pseudo_id,
    session_id, page_path
FROM named_events
WHERE shard_date >= '20201101' AND shard_date <= '20210131' AND session_id IS NOT NULL
    AND event_name IN ('add_to_cart', 'purchase', 'begin_checkout')
