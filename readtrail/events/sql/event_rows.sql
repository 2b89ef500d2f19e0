-- Every event with its own columns and all derived fields.
WITH looked_up AS (
    SELECT *,
        [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id,
        [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_number'][1]
            AS session_number,
        [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1] AS active_ms,
        [p.value.int_value FOR p IN event_params IF p.key = 'session_engaged'][1]
            AS session_engaged,
        [p.value.int_value FOR p IN event_params IF p.key = 'entrances'][1] AS entrances,
        [p.value.int_value FOR p IN event_params IF p.key = 'percent_scrolled'][1]
            AS percent_scrolled,
        [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
        [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1] AS page_referrer,
        [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS page_title
    FROM web_events
)
SELECT *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
         THEN try_strptime(event_date, '%Y%m%d')::DATE END AS date,
    regexp_replace(string_split(page_location, '?')[1], '/\z', '') AS page_path,
    CASE WHEN contains(page_path, '/journal/') THEN 'Clinical Journal'
         WHEN contains(page_path, '/cme/') THEN 'CME Module'
         WHEN contains(page_path, '/symposium/') THEN 'Symposium'
         WHEN contains(page_path, '/news/') THEN 'News & Trials'
         WHEN contains(page_path, '/guide/') THEN 'Prescribing Guide'
         WHEN contains(page_path, '/product/') THEN 'Product'
         ELSE 'Other' END AS path_category,
    looked_up.traffic_source.source AS source,
    looked_up.traffic_source.medium AS medium,
    looked_up.traffic_source.name AS campaign,
    coalesce(
        MAP {
            'organic': 'Organic Search',
            'cpc': 'Paid Search', 'paid': 'Paid Search', 'ppc': 'Paid Search',
            'email': 'Email',
            'referral': 'Referral',
            'social': 'Organic Social', 'social-network': 'Organic Social'
        }[medium],
        if(medium = '(none)' AND source = '(direct)', 'Direct', 'Other')
    ) AS channel_group
FROM looked_up
