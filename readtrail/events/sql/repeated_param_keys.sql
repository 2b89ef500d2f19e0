-- uses: param_rows
WITH per_event AS (
    SELECT event_number, event_name, param_key, count(*) AS entries,
        count(DISTINCT (string_value, int_value, float_value, double_value)) AS variants
    FROM param_rows
    WHERE param_key IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, param_key, count(*) AS events,
    count(*) FILTER (variants > 1) AS conflicting_events, max(entries) AS max_entries
FROM per_event
WHERE entries > 1
GROUP BY ALL
