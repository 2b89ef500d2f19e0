"""The flat, typed fields of a nested event. Every job reads the log through these definitions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.functions.dates import parse_day
from readtrail.functions.expressions import quote
from readtrail.functions.labels import channel_group
from readtrail.functions.params import param, param_entries
from readtrail.functions.urls import page_path
from readtrail.sources.schema import PAYLOAD_SCHEMA
from readtrail.sources.tables import read_events

# Fields extracted from an event parameter, mapped to (parameter key, expected value field).
PARAM_FIELDS = {
    "session_id": ("ga_session_id", "int_value"),
    "session_number": ("ga_session_number", "int_value"),
    "engagement_time_msec": ("engagement_time_msec", "int_value"),
    "session_engaged": ("session_engaged", "int_value"),
    "entrances": ("entrances", "int_value"),
    "percent_scrolled": ("percent_scrolled", "int_value"),
    "page_location": ("page_location", "string_value"),
    "page_referrer": ("page_referrer", "string_value"),
    "page_title": ("page_title", "string_value"),
}

# Fields extracted from a struct column.
NESTED_FIELDS = {
    "source": "traffic_source.source",
    "medium": "traffic_source.medium",
    "campaign": "traffic_source.name",
    "country": "geo.country",
    "region": "geo.region",
    "device_category": "device.category",
    "browser": "device.browser",
}


def fingerprint() -> Column:
    """Return a 32-byte hash of the event payload, to match duplicates without shuffling full rows.

    Serialising to JSON distinguishes values that collide under Spark's built-in hashes, such as a
    null array and an empty one, or a value swapped with an adjacent null field.
    """
    return F.expr(
        f"unhex(sha2(to_json(struct({', '.join(PAYLOAD_SCHEMA.names)})), 256))"
    )


_DERIVED_FIELDS: dict[str, Callable[[], Column]] = {
    **{name: partial(param, *param_spec) for name, param_spec in PARAM_FIELDS.items()},
    **{name: partial(F.expr, path) for name, path in NESTED_FIELDS.items()},
    "date": partial(parse_day, "event_date"),
    "event_time": partial(F.timestamp_micros, "event_timestamp"),
    "page_path": lambda: page_path(derived_field("page_location")),
    "search_term": partial(param, "search_term", "string_value"),
    # The site's tag sends whole hours in int_value and fractional hours in float_value.
    "credit_hours": lambda: F.coalesce(
        param("credit_hours", "float_value"), param("credit_hours", "int_value")
    ),
    "quiz_score": partial(param, "quiz_score", "double_value"),
    "channel_group": partial(
        channel_group, NESTED_FIELDS["source"], NESTED_FIELDS["medium"]
    ),
    "param_entries": param_entries,
    "fingerprint": fingerprint,
}


def derived_field(name: str) -> Column:
    """Return the column expression for a derived field."""
    return _DERIVED_FIELDS[name]()


def flatten(events: DataFrame, *optional: str, having: Sequence[str] = ()) -> DataFrame:
    """Select the ``having`` and ``optional`` fields, dropping rows with a null ``having`` field.

    This needs no shuffle, and nested column pruning limits the scan to the required leaf columns.
    """
    field_names = (*having, *optional)
    flattened = events.select(
        *(derived_field(n).alias(n) if n in _DERIVED_FIELDS else n for n in field_names)
    )
    if required_derived := ", ".join(
        name for name in having if name in _DERIVED_FIELDS
    ):
        # Block predicate pushdown: Spark would push the filter below the projection and repeat the
        # parameter lookups. It cannot push it below a generator, even one that yields a single row.
        flattened = flattened.selectExpr(
            f"* EXCEPT ({required_derived})",
            f"stack(1, {required_derived}) AS ({required_derived})",
        )
    if not having:
        return flattened
    return flattened.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in having)
    ).selectExpr(*field_names)


def only(events: DataFrame, *event_names: str) -> DataFrame:
    """Filter events by exact name. The predicate is pushed down to the Parquet scan."""
    return events.filter(f"event_name IN ({', '.join(map(quote, event_names))})")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat, typed row per event, with every documented field and parameter.

    Strings are not normalised. Invalid dates, missing parameters and values in the wrong value
    field all become null. If a parameter is repeated, its first entry is used.
    """
    return flatten(
        read_events(spark, data_dir),
        "shard_date",
        "date",
        "event_time",
        "event_name",
        "user_pseudo_id",
        "user_id",
        "platform",
        *NESTED_FIELDS,
        *PARAM_FIELDS,
    )
