-- The dates on which each user was active.
-- uses: event_rows
SELECT DISTINCT user_pseudo_id, date FROM event_rows
WHERE user_pseudo_id IS NOT NULL AND date IS NOT NULL
