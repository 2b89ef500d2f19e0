-- uses: traffic_table
SELECT *,
    (engagement_rate_pct - min(engagement_rate_pct) OVER ())
        / nullif(max(engagement_rate_pct) OVER () - min(engagement_rate_pct) OVER (), 0)
        AS engagement_heat,
    (cme_completion_rate_pct - min(cme_completion_rate_pct) OVER ())
        / nullif(max(cme_completion_rate_pct) OVER () - min(cme_completion_rate_pct) OVER (), 0)
        AS completion_heat
FROM traffic_table
ORDER BY sessions DESC, source NULLS FIRST, medium NULLS FIRST
