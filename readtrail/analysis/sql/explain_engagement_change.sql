-- uses: event_rows
WITH visits AS (
    SELECT shard_date >= '20210102' AS is_new, if(sum(active_ms) > 10000, 100, 0) AS engaged,
        min(medium) AS medium, min(device.category) AS device, min(geo.country) AS country
    FROM event_rows
    WHERE shard_date BETWEEN '20201203' AND '20210131'
        AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY is_new, user_pseudo_id, session_id
), overall AS (
    SELECT nullif(count(*) FILTER (NOT is_new), 0) AS old_total,
        nullif(count(*) FILTER (is_new), 0) AS new_total,
        (avg(engaged) FILTER (NOT is_new) + avg(engaged) FILTER (is_new)) / 2 AS mean_rate
    FROM visits
), segments AS (
    SELECT dimension, segment,
        count(*) FILTER (NOT is_new) AS previous_visits, count(*) FILTER (is_new) AS current_visits,
        avg(engaged) FILTER (NOT is_new) AS previous_rate_pct,
        avg(engaged) FILTER (is_new) AS current_rate_pct
    FROM visits UNPIVOT INCLUDE NULLS (segment FOR dimension IN (medium, device, country))
    GROUP BY dimension, segment
)
SELECT segments.*,
    coalesce(current_rate_pct - previous_rate_pct, 0)
        * (current_visits / new_total + previous_visits / old_total) / 2 AS rate_effect,
    (current_visits / new_total - previous_visits / old_total)
        * (list_avg([previous_rate_pct, current_rate_pct]) - mean_rate) AS mix_effect
FROM segments, overall
