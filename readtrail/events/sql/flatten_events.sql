-- uses: event_rows
SELECT shard_date, date, make_timestamp(event_timestamp) AS event_time, event_name, user_pseudo_id,
    user_id, platform, source, medium, campaign, geo.country, geo.region,
    device.category AS device_category, device.browser, session_id, session_number,
    active_ms AS engagement_time_msec, session_engaged, entrances, percent_scrolled,
    page_location, page_referrer, page_title
FROM event_rows
