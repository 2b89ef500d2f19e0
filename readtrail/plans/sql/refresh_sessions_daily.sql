-- uses: sessions_daily AS earlier, corrected_sessions_daily AS later
SELECT *,
    CASE WHEN NOT EXISTS (FROM earlier WHERE earlier.date IS NOT DISTINCT FROM later.date)
        THEN 'inserted'
         WHEN EXISTS (FROM earlier WHERE earlier IS NOT DISTINCT FROM later) THEN 'unchanged'
         ELSE 'updated' END AS row_state
FROM later
