-- uses: sessions_daily AS reported
-- uses: distinct_sessions_daily AS single, human_sessions_daily AS human
SELECT date, 'as reported' AS log, * EXCLUDE (date) FROM reported
UNION ALL SELECT date, 'without copies', * EXCLUDE (date) FROM single
UNION ALL SELECT date, 'without copies and robots', * EXCLUDE (date) FROM human
