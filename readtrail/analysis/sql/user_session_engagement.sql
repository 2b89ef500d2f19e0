-- uses: period_rows
SELECT user_pseudo_id, session_id, sum(active_ms)::BIGINT AS total_eng_ms
FROM period_rows
GROUP BY ALL
