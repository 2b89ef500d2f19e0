"""Explicit schemas for the input tables.

Schema inference is avoided because it costs a Spark job per read and would parse YYYYMMDD
partition values as numbers.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# The event payload sent by the collector. Rows that match on all of these fields are duplicates.
PAYLOAD_SCHEMA = _struct(
    event_date=_TEXT,
    event_name=_TEXT,
    event_timestamp=_WHOLE,
    user_pseudo_id=_TEXT,
    user_id=_TEXT,
    traffic_source=_struct(source=_TEXT, medium=_TEXT, name=_TEXT),
    platform=_TEXT,
    geo=_struct(country=_TEXT, region=_TEXT),
    device=_struct(category=_TEXT, browser=_TEXT),
    event_params=ArrayType(
        _struct(
            key=_TEXT,
            value=_struct(
                string_value=_TEXT,
                int_value=_WHOLE,
                float_value=_REAL,
                double_value=_REAL,
            ),
        )
    ),
)

# shard_date is the date of the row's export. For late-arriving events it is after event_date.
EVENT_SCHEMA = _struct(*PAYLOAD_SCHEMA, shard_date=_TEXT)
REEXPORT_SCHEMA = _struct(*EVENT_SCHEMA, exported_at=TimestampType())
EXPORT_LINE_SCHEMA = _struct(line_id=_WHOLE, shard_date=_TEXT, raw_line=_TEXT)

# Stored events may also record their source re-export or line, and how many rows they represent.
STORED_EVENT_SCHEMA = _struct(*REEXPORT_SCHEMA, line_id=_WHOLE, copies=_WHOLE)
QUARANTINE_SCHEMA = _struct(*EXPORT_LINE_SCHEMA, status=_TEXT)

TAXONOMY_SCHEMA = _struct(page_path=_TEXT, content_category=_TEXT)
CATEGORY_RULE_SCHEMA = _struct(
    rule_id=_WHOLE, path_fragment=_TEXT, content_category=_TEXT
)
CHANNEL_RULE_SCHEMA = _struct(
    rule_id=_WHOLE, match_source=_TEXT, match_medium=_TEXT, channel_group=_TEXT
)
FUNNEL_STAGE_SCHEMA = _struct(
    stage_id=_WHOLE,
    funnel_name=_TEXT,
    stage_label=_TEXT,
    event_name=_TEXT,
    path_fragment=_TEXT,
)
CAMPAIGN_SEND_SCHEMA = _struct(
    send_id=_WHOLE,
    campaign=_TEXT,
    user_id=_TEXT,
    sent_at=TimestampType(),
    held_out=BooleanType(),
)

TABLE_SCHEMAS = {
    "web_events": EVENT_SCHEMA,
    "reexported_events": REEXPORT_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
    "content_taxonomy": TAXONOMY_SCHEMA,
    "category_rules": CATEGORY_RULE_SCHEMA,
    "channel_rules": CHANNEL_RULE_SCHEMA,
    "funnel_stages": FUNNEL_STAGE_SCHEMA,
    "campaign_sends": CAMPAIGN_SEND_SCHEMA,
}
