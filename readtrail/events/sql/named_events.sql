-- Every event with the site's own name for it.
-- uses: event_rows
SELECT *,
    CASE event_name
        WHEN 'scroll' THEN 'scroll_depth_75'
        WHEN 'add_to_cart' THEN 'cme_module_start'
        WHEN 'begin_checkout' THEN 'pdf_download'
        WHEN 'purchase' THEN 'cme_module_complete'
        WHEN 'view_item' THEN 'content_view'
        WHEN 'view_item_list' THEN 'content_list_view'
        ELSE event_name END AS domain_event
FROM event_rows
