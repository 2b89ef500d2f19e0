"""Parse and validate the most recent shards, which arrive as one JSON line per event."""

from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from readtrail.functions.dates import parse_day
from readtrail.functions.expressions import first_match
from readtrail.functions.params import repeats_param
from readtrail.sources.schema import EVENT_SCHEMA, PAYLOAD_SCHEMA, QUARANTINE_SCHEMA

ACCEPTED = "accepted"

# The reports read one value from each of these parameters, so a duplicate key is ambiguous.
SINGLE_VALUED_KEYS = ("ga_session_id", "engagement_time_msec", "page_location")

# from_json stops after the first value and would accept '{} junk' or two concatenated events. Each
# line is therefore wrapped in an array with a trailing sentinel, and is valid only if the sentinel
# parses as the second element. The envelope's field names are random so that no line can spoof them.
_ITEMS, _END = (f"_{token_hex(8)}" for _ in range(2))
_BEFORE_LINE = f'{{"{_ITEMS}":['
_AFTER_LINE = f',{{"{_END}":true}}]}}'
_ITEM_SCHEMA = StructType([*PAYLOAD_SCHEMA, StructField(_END, BooleanType())])
_ENVELOPE_SCHEMA = StructType(
    [
        StructField(_ITEMS, ArrayType(_ITEM_SCHEMA)),
        StructField("_unreadable", StringType()),
    ]
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_IS_SINGLE_OBJECT = f"""
    parsed._unreadable IS NULL AND array_size(parsed.{_ITEMS}) <=> 2
    AND get(parsed.{_ITEMS}, 0) IS NOT NULL AND get(parsed.{_ITEMS}, 1).{_END} <=> true
"""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each export line once, adding the event columns and a validation ``status``.

    The status is the first match among ``malformed`` (not a single JSON object matching the event
    schema), ``bad_date``, ``repeated_key`` and ``accepted``. Unknown fields are ignored. For
    accepted lines, ``raw_line`` is no longer needed and is set to null.
    """
    envelope = F.concat(F.lit(_BEFORE_LINE), "raw_line", F.lit(_AFTER_LINE))
    parsed = lines.withColumn(
        "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    events = parsed.selectExpr(
        *lines.columns,
        f"NOT ({_IS_SINGLE_OBJECT}) AS malformed",
        f"get(parsed.{_ITEMS}, 0) AS event",
    ).select(*lines.columns, "malformed", "event.*")
    status = first_match(
        [
            (F.col("malformed"), "malformed"),
            (parse_day("event_date").isNull(), "bad_date"),
            (reduce(or_, map(repeats_param, SINGLE_VALUED_KEYS)), "repeated_key"),
        ],
        ACCEPTED,
    )
    return (
        events.withColumn("status", status)
        .withColumn("raw_line", F.expr(f"IF(status = '{ACCEPTED}', NULL, raw_line)"))
        .drop("malformed", _END)
    )


def select_accepted_events(validated_lines: DataFrame) -> DataFrame:
    """Return the events that passed validation, each with its source ``line_id``."""
    return validated_lines.filter(f"status = '{ACCEPTED}'").select(
        *EVENT_SCHEMA.names, "line_id"
    )


def select_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and the reason in ``status``."""
    return validated_lines.filter(f"status != '{ACCEPTED}'").select(
        *QUARANTINE_SCHEMA.names
    )
