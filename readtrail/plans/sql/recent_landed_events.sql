-- The last 30 days of the log once re-exports and accepted lines have been landed.
-- uses: corrected_events, checked_lines
WITH accepted AS (SELECT * FROM checked_lines WHERE status = 'accepted'),
landed AS (
    SELECT * FROM corrected_events WHERE shard_date NOT IN (SELECT shard_date FROM accepted)
    UNION ALL BY NAME
    SELECT * FROM accepted
)
SELECT * FROM landed
WHERE strptime(shard_date, '%Y%m%d')
    > (SELECT strptime(max(shard_date), '%Y%m%d') - INTERVAL 30 DAY FROM landed)
