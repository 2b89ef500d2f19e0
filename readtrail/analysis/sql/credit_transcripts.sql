-- uses: event_rows
WITH completions AS (
    SELECT user_id, coalesce(date, strptime(shard_date, '%Y%m%d')) AS date,
        regexp_replace(lower(page_location), '(?s)^\s*(https?://[^/?#]*)?|[?#].*', '', 'g') AS path,
        [coalesce(p.value.float_value, p.value.int_value)
            FOR p IN event_params IF p.key = 'credit_hours'][1] AS credit,
        [p.value.double_value FOR p IN event_params IF p.key = 'quiz_score'][1] AS score
    FROM event_rows
    WHERE event_name = 'purchase' AND user_id != '' AND page_path IS NOT NULL
), modules AS (
    SELECT user_id, date_trunc('month', min(date))::DATE AS month,
        max(score) FILTER (isfinite(score)) AS best_score,
        max(credit) FILTER (isfinite(credit)) AS hours
    FROM completions
    GROUP BY user_id, regexp_replace(path, '[/ \t\r\n]+$', '')
)
SELECT user_id, month, count(*) AS modules, coalesce(sum(hours), 0) AS credit_hours,
    avg(best_score) AS avg_quiz_score,
    sum(credit_hours) OVER (PARTITION BY user_id ORDER BY month) AS hours_to_date
FROM modules
GROUP BY user_id, month
