-- uses: sessions_daily
SELECT * FROM sessions_daily ORDER BY date NULLS FIRST
