-- uses: sessions_daily
SELECT date, sessions, engaged_sessions
FROM sessions_daily
WHERE date BETWEEN DATE '2020-11-03' AND DATE '2021-01-31'
ORDER BY date
