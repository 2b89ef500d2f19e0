"""Event log repairs: deduplication and recovery of missing session IDs."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.copies import (
    DuplicateCandidateFilter,
    fingerprint_events,
    colocate_duplicates,
)
from readtrail.events.fields import flatten
from readtrail.events.measures import MEASURES
from readtrail.functions.dates import MINUTE_US
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET
from readtrail.operators.sequences import match_nearest
from readtrail.sources.schema import EVENT_SCHEMA, PAYLOAD_SCHEMA
from readtrail.sources.shards import EventStore
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import resolve_output_folder, limit_split_size, release

_MAX_COPIES_PER_ROW = 10_000

# Sorting a Parquet split of this size takes under 300 MB, so two concurrent tasks fit a 2 GB heap.
_SPLIT_BYTES = 8 * 1024**2


def without_copies(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping each one's earliest shard and its row count in ``copies``.

    Each partition holds only a few dates, so the result can be written by day without another
    shuffle.
    """
    fingerprints = fingerprint_events(events, "shard_date")
    unique_events, duplicate_candidates = DuplicateCandidateFilter(fingerprints).split(
        events.select(*EVENT_SCHEMA.names)
    )
    release(fingerprints)
    deduplicated = (
        colocate_duplicates(duplicate_candidates)
        .groupBy(*PAYLOAD_SCHEMA.names, BUCKET)
        .agg(*named_columns(shard_date=MEASURES["first_shard"], copies="sum(copies)"))
        .drop(BUCKET)
    )
    return deduplicated.unionByName(unique_events.selectExpr("*", "1L AS copies"))


def deduplicate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated event log and return its flattened events.

    There is no event ID, so rows are duplicates if they match on every column except the shard.
    The output overwrites the ``clean_events`` event store under ``output_dir``.
    """
    store = EventStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'clean')}/clean_events"
    )
    with limit_split_size(spark, _SPLIT_BYTES):
        store.table.overwrite(
            without_copies(read_events(spark, data_dir)), regroup=False
        )
    fields = (
        "shard_date",
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "session_id",
    )
    return flatten(store.table.read(), *fields, "copies")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(copies, 1, -{_MAX_COPIES_PER_ROW})) AS remaining"
        )
        .repartition(*df.columns, "remaining")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(remaining, {_MAX_COPIES_PER_ROW}))) AS copy",
        )
        .drop("copies", "remaining", "copy")
    )


def recover_session_ids(
    spark: SparkSession, data_dir: str, within_minutes: int = 30
) -> DataFrame:
    """Return events that lack a session ID, forward-filled from the same user's recent activity.

    The ID comes from the user's latest event within ``within_minutes`` that has an ID of its own,
    and ``gap_us`` is the time since that event. Both columns are null if there is no match.
    """
    user_time_keys = ("user_pseudo_id", "event_timestamp")
    events = flatten(
        read_events(spark, data_dir), "event_name", "session_id", having=user_time_keys
    )
    timeline = events.groupBy(
        *user_time_keys,
        "session_id",
        *named_columns(event_name="IF(session_id IS NULL, event_name, NULL)"),
    ).agg(*named_columns(copies="count(*)"))
    matched = match_nearest(
        timeline, ["user_pseudo_id"], "session_id", within_minutes * MINUTE_US
    )
    return _explode_copies(matched)
