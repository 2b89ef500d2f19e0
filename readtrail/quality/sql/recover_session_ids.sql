-- uses: event_rows
WITH timed AS (
    SELECT * FROM event_rows WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), orphans AS (
    SELECT *, row_number() OVER () AS number FROM timed WHERE session_id IS NULL
)
SELECT orphan.user_pseudo_id, orphan.event_timestamp, orphan.event_name, donor.session_id,
    orphan.event_timestamp - donor.event_timestamp AS gap_us
FROM orphans AS orphan
LEFT JOIN timed AS donor ON donor.user_pseudo_id = orphan.user_pseudo_id
    AND donor.session_id IS NOT NULL
    AND donor.event_timestamp BETWEEN orphan.event_timestamp - 1800000000 AND orphan.event_timestamp
QUALIFY row_number() OVER (PARTITION BY number ORDER BY gap_us, donor.session_id DESC) = 1
