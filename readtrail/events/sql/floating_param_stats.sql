-- uses: param_rows
WITH firsts AS (
    SELECT * FROM param_rows
    WHERE param_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_number, param_key ORDER BY param_position) = 1
), slots AS (
    SELECT event_name, param_key, 'float_value' AS slot, float_value AS reading FROM firsts
    UNION ALL
    SELECT event_name, param_key, 'double_value', double_value FROM firsts
)
SELECT event_name, param_key, slot, count(*) AS readings,
    min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM slots
WHERE isfinite(reading)
GROUP BY ALL
