"""Read-only data quality audits of shard deliveries, session IDs and visitors."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import SECOND_US, format_day, parse_day
from readtrail.functions.expressions import named_columns
from readtrail.operators.days import fill_missing_dates
from readtrail.operators.sequences import with_trailing_count
from readtrail.sources.shards import filter_by_deliveries, get_latest_export_times
from readtrail.sources.tables import (
    REPORTING_PERIOD,
    ShardRange,
    in_shards,
    read_events,
    read_table,
)
from readtrail.vocabulary import IS_SESSION_START, PAGE_VIEW

# Bot detection threshold: this many page loads within the window is too fast for a human.
BOT_MIN_PAGE_LOADS = 30
BOT_WINDOW_SECONDS = 60


def shard_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, late arrivals and events that the reports silently drop, per daily shard.

    A day that was never delivered appears with zero counts.
    """
    fields = (
        "shard_date",
        "fingerprint",
        "date",
        "user_pseudo_id",
        "param_entries",
        "session_id",
    )
    quality_checks = {
        "bad_dates": "date IS NULL",
        "no_user": "user_pseudo_id IS NULL",
        "no_params": "param_entries = 0",
        "no_session_id": "session_id IS NULL",
    }
    distinct_events = (
        flatten(read_events(spark, data_dir), *fields)
        .groupBy(
            "fingerprint",
            *named_columns(
                day=parse_day("shard_date"), happened="date", **quality_checks
            ),
        )
        .agg(*named_columns(copies="count(*)"))
    )
    shard_stats = distinct_events.groupBy(*named_columns(date="day")).agg(
        *named_columns(
            events="sum(copies)",
            repeated_events="sum(copies - 1)",
            late_events="sum(IF(happened < day, copies, 0))",
            max_delay_days="max(bigint(date_diff(day, happened))) FILTER (WHERE happened < day)",
            **{check: f"sum(IF({check}, copies, 0))" for check in quality_checks},
        )
    )
    return (
        fill_missing_dates(shard_stats)
        .fillna(0, ["events", "repeated_events", "late_events", *quality_checks])
        .select(format_day("date").alias("shard_date"), *shard_stats.columns[1:])
    )


def session_key_audit(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the session IDs on which the four reports disagree due to different session keys.

    These IDs are shared by several users, span several dates, or do not have exactly one start.
    """
    fields = ("user_pseudo_id", "event_date", "event_name", "source", "medium")
    # Pre-aggregate to shrink the input to the distinct counts: most of a session's events share
    # these keys.
    pre_aggregated = (
        flatten(read_events(spark, data_dir, shards), *fields, having=["session_id"])
        .groupBy(
            "session_id",
            "user_pseudo_id",
            "event_date",
            *named_columns(
                origin=f"IF({IS_SESSION_START}, struct(source, medium), NULL)"
            ),
        )
        .agg(*measure_columns("starts", "events"))
    )
    return (
        pre_aggregated.groupBy("session_id")
        .agg(
            *measure_columns("users"),
            *named_columns(
                dates="count(DISTINCT event_date)",
                starts="sum(starts)",
                origins="count(DISTINCT origin)",
                events="sum(events)",
            ),
        )
        .filter("users > 1 OR dates > 1 OR starts != 1")
    )


def compare_shards(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count rows kept, added and removed per shard and event name, including duplicates."""
    keys = ("shard_date", "event_name", "fingerprint")
    before = flatten(stored, *keys).selectExpr("*", "false AS is_new")
    after = flatten(delivered, *keys).selectExpr("*", "true AS is_new")
    row_counts = (
        before.union(after)
        .groupBy(*keys)
        .agg(*named_columns(old="count_if(NOT is_new)", new="count_if(is_new)"))
    )
    return row_counts.groupBy("shard_date", "event_name").agg(
        *named_columns(
            kept="sum(least(old, new))",
            added="sum(greatest(new - old, 0))",
            removed="sum(greatest(old - new, 0))",
        )
    )


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many rows each day's latest re-export would add to and remove from its shard."""
    reexports = read_table(spark, data_dir, "reexported_events")
    latest_exports = get_latest_export_times(reexports)
    stored = read_events(spark, data_dir).filter(in_shards(latest_exports))
    return compare_shards(stored, filter_by_deliveries(reexports, latest_exports))


def find_peak_activity_windows(
    events: DataFrame, window_seconds: int, bot_min_loads: int
) -> DataFrame:
    """Compute ``suspected_robots`` from any DataFrame of events."""
    page_views = only(events, PAGE_VIEW)
    page_loads = flatten(
        page_views, having=["user_pseudo_id", "event_timestamp"]
    ).distinct()
    return (
        with_trailing_count(page_loads, ["user_pseudo_id"], window_seconds * SECOND_US)
        .groupBy("user_pseudo_id")
        .agg(
            *named_columns(
                loads="count(*)",
                peak_loads="max(trailing_count)",
                peak_end_us="min(struct(-trailing_count, event_timestamp)).event_timestamp",
                suspected=f"max(trailing_count) >= {bot_min_loads}",
            )
        )
    )


def suspected_robots(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = BOT_WINDOW_SECONDS,
    bot_min_loads: int = BOT_MIN_PAGE_LOADS,
) -> DataFrame:
    """Return each cookie's peak page loads in a sliding window, flagging suspected bots."""
    return find_peak_activity_windows(
        read_events(spark, data_dir), window_seconds, bot_min_loads
    )
