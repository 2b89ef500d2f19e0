-- uses: event_rows
WITH begun AS (
    SELECT user_pseudo_id, page_path, min(event_timestamp) AS start_us
    FROM event_rows
    WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND page_path IS NOT NULL
        AND event_timestamp IS NOT NULL
    GROUP BY ALL
), attempts AS (
    SELECT user_pseudo_id, page_path,
        min(event_timestamp - start_us)
            FILTER (event_name = 'purchase' AND event_timestamp >= start_us)
            AS duration
    FROM begun NATURAL JOIN event_rows
    GROUP BY ALL
)
SELECT page_path, count(*) AS starters, count(duration) AS completers,
    100 * completers / starters AS completion_pct, median(duration::DOUBLE) / 1e6 AS median_seconds
FROM attempts
GROUP BY page_path
