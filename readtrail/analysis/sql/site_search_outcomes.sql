-- uses: event_rows
WITH steps AS (
    SELECT user_pseudo_id, session_id, event_timestamp, event_name, page_path,
        [p.value.string_value FOR p IN event_params IF p.key = 'search_term'][1] AS typed
    FROM event_rows
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
), searches AS (
    SELECT DISTINCT user_pseudo_id, session_id, event_timestamp AS searched_us,
        lower(trim(typed, ' ')) AS term
    FROM steps
    WHERE event_name = 'site_search' AND term != ''
), spans AS (
    SELECT searches.*, min(later.searched_us) AS next_us
    FROM searches
    LEFT JOIN searches AS later ON later.user_pseudo_id = searches.user_pseudo_id
        AND later.session_id = searches.session_id AND later.searched_us > searches.searched_us
    GROUP BY ALL
), followed AS (
    SELECT spans.*, list(event_name) AS names,
        first(page_path ORDER BY event_timestamp, page_path)
            FILTER (event_name = 'page_view' AND page_path IS NOT NULL) AS next_page
    FROM spans
    LEFT JOIN steps ON steps.user_pseudo_id = spans.user_pseudo_id
        AND steps.session_id = spans.session_id AND event_timestamp > searched_us
        AND event_timestamp <= coalesce(next_us, event_timestamp)
    GROUP BY ALL
)
SELECT term, count(*) AS searches, count(DISTINCT user_pseudo_id) AS users,
    count(next_us) AS searched_again,
    count(*) FILTER (next_us IS NULL AND NOT list_contains(names, 'page_view')) AS exits,
    count(*) FILTER (list_contains(names, 'add_to_cart')) AS led_to_start,
    count(*) FILTER (list_contains(names, 'begin_checkout')) AS led_to_download,
    first(next_page ORDER BY times DESC, next_page) AS top_next_page
FROM (SELECT *, count(next_page) OVER (PARTITION BY term, next_page) AS times FROM followed)
GROUP BY term
