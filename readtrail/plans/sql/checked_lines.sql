-- Each export line with its event and its status.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS line FROM export_lines
), parsed AS (
    SELECT line_id, shard_date,
        json_type(line) IS DISTINCT FROM 'OBJECT' OR list_contains(
            json_type(line,
                ['$.event_timestamp', '$.traffic_source', '$.geo', '$.device', '$.event_params'])
                || json_type(line, '$.event_params[*]')
                || json_type(line, '$.event_params[*].value')
                || json_type(line, '$.event_params[*].value.int_value')
                || json_type(line, '$.event_params[*].value.float_value')
                || json_type(line, '$.event_params[*].value.double_value'),
            'VARCHAR'
        ) AS malformed,
        unnest(json_transform(line, '{
            "event_date": "VARCHAR", "event_name": "VARCHAR", "event_timestamp": "BIGINT",
            "user_pseudo_id": "VARCHAR",
            "traffic_source": {"source": "VARCHAR", "medium": "VARCHAR", "name": "VARCHAR"},
            "event_params": [{"key": "VARCHAR", "value": {
                "string_value": "VARCHAR", "int_value": "BIGINT",
                "float_value": "DOUBLE", "double_value": "DOUBLE"
            }}]
        }'))
    FROM objects
)
SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN (regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001') IS NOT TRUE
             OR try_strptime(event_date, '%Y%m%d') IS NULL THEN 'bad_date'
         WHEN len([p FOR p IN event_params IF p.key = 'ga_session_id']) > 1
             OR len([p FOR p IN event_params IF p.key = 'engagement_time_msec']) > 1
             OR len([p FOR p IN event_params IF p.key = 'page_location']) > 1 THEN 'repeated_key'
         ELSE 'accepted' END AS status
FROM parsed
