-- uses: named_events
SELECT date, domain_event, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM named_events
GROUP BY ALL
