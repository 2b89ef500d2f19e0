-- uses: event_funnel
SELECT funnel_stage, sessions, users, drop_off_from_prev_pct, cumulative_conversion_pct
FROM event_funnel
ORDER BY stage_order
