-- uses: event_funnel
SELECT stage_order, funnel_stage, sessions FROM event_funnel ORDER BY stage_order
