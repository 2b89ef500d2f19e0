-- The stages of the standing funnel.
SELECT * FROM (VALUES
    (1::BIGINT, 'Stage 1: Content view', 'page_view'),
    (2, 'Stage 2: CME module start', 'add_to_cart'),
    (3, 'Stage 3: CME module complete', 'purchase')
) AS stages (stage_order, funnel_stage, stage_event)
