-- uses: period_rows
SELECT user_pseudo_id, session_id,
    bool_or(event_name = 'page_view') AS reached_stage_1,
    bool_or(event_name = 'add_to_cart') AS reached_stage_2,
    bool_or(event_name = 'purchase') AS reached_stage_3
FROM period_rows
WHERE len(event_params) > 0
GROUP BY ALL
HAVING reached_stage_1 OR reached_stage_2 OR reached_stage_3
