"""Jobs that filter events by name and count them by the site's domain event names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.labels import domain_event
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.vocabulary import (
    MODULE_COMPLETION,
    MODULE_START,
    PDF_DOWNLOAD,
    SESSION_KEYS,
)


def domain_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per day and domain event name, such as ``cme_module_start``."""
    events = flatten(
        read_events(spark, data_dir), "date", "event_name", "user_pseudo_id"
    )
    return events.groupBy("date", domain_event().alias("domain_event")).agg(
        *measure_columns("events", "users")
    )


def conversion_events(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    event_names: Sequence[str] = (MODULE_START, MODULE_COMPLETION, PDF_DOWNLOAD),
) -> DataFrame:
    """Return the individual starts, completions and downloads that the daily report aggregates.

    Like the report, it excludes events without a session id, so its rows reconcile with the totals.
    """
    events = only(read_events(spark, data_dir, shards), *event_names)
    fields = ("date", "event_time", "event_name", "user_pseudo_id", "page_path")
    return flatten(events, *fields, having=["session_id"]).select(
        "date",
        "event_time",
        domain_event().alias("domain_event"),
        *SESSION_KEYS,
        "page_path"
    )
