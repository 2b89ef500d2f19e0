-- One row per parameter entry, with a number that tells its event from equal ones.
SELECT event_number, shard_date, event_name, event_timestamp, user_pseudo_id, param_position,
    entry.key AS param_key, entry.value.string_value, entry.value.int_value,
    entry.value.float_value, entry.value.double_value
FROM (
    SELECT *, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS param_position
    FROM (SELECT *, row_number() OVER () AS event_number FROM web_events)
)
