-- uses: event_rows
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, path_category, page_path,
        count(DISTINCT session_id) AS sessions
    FROM event_rows
    WHERE event_name = 'page_view' AND session_id IS NOT NULL AND date IS NOT NULL
        AND page_path IS NOT NULL
    GROUP BY ALL
)
SELECT this.week_start, this.path_category AS content_category,
    row_number() OVER (
        PARTITION BY this.week_start, this.path_category ORDER BY this.sessions DESC, this.page_path
    ) AS page_position,
    this.page_path, this.sessions, coalesce(earlier.sessions, 0) AS previous_sessions
FROM weekly AS this
LEFT JOIN weekly AS earlier
    ON earlier.page_path = this.page_path AND earlier.week_start = this.week_start - 7
QUALIFY page_position <= 5
