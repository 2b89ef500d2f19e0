-- uses: param_rows
SELECT event_name, param_key, count(*) AS entries, count(DISTINCT event_number) AS events,
    count(DISTINCT event_number) / any_value(total) AS coverage,
    count(string_value) AS string_entries, count(int_value) AS int_entries,
    count(float_value) AS float_entries, count(double_value) AS double_entries,
    min(shard_date) AS first_shard, max(shard_date) AS last_shard
FROM param_rows
JOIN (SELECT event_name AS name, count(*) AS total FROM web_events GROUP BY ALL)
    ON event_name IS NOT DISTINCT FROM name
GROUP BY event_name, param_key
