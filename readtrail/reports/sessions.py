"""Daily report of sessions, engagement and conversions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.functions.rates import mean_seconds, percent
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.vocabulary import (
    ENGAGEMENT_THRESHOLD_MS,
    IS_COMPLETION,
    IS_DOWNLOAD,
    IS_MODULE_START,
)

SESSION_DAY_KEYS = ("date", "session_id", "user_pseudo_id")
CONVERSIONS = {
    "pdf_downloads": IS_DOWNLOAD,
    "cme_completions": IS_COMPLETION,
    "cme_starts": IS_MODULE_START,
}


def extract_session_day_metrics(events: DataFrame, *by: str) -> DataFrame:
    """Return each event's additive metrics with its date, session ID, user and ``by`` fields."""
    fields = ("date", "user_pseudo_id", "event_name", "engagement_time_msec", *by)
    return flatten(events, *fields, having=["session_id"]).selectExpr(
        *SESSION_DAY_KEYS,
        *by,
        "engagement_time_msec AS engagement_ms",
        *(f"bigint({condition}) AS {name}" for name, condition in CONVERSIONS.items()),
    )


def sum_session_day_metrics(metrics: DataFrame, *by: str) -> DataFrame:
    """Sum per-event metrics or partial aggregates per date, session ID, user and ``by`` fields."""
    return metrics.groupBy(*SESSION_DAY_KEYS, *by).agg(
        *sum_columns("engagement_ms", *CONVERSIONS)
    )


def aggregate_session_days(events: DataFrame, *by: str) -> DataFrame:
    """Aggregate engagement time and conversions per date, session ID, user and ``by`` fields."""
    return sum_session_day_metrics(extract_session_day_metrics(events, *by), *by)


def summarise_days(
    session_days: DataFrame,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up session-day totals into unsorted report rows, one per date and ``by`` columns."""
    # Pre-aggregating to one row per session ID turns both distinct counts into plain counts.
    session_totals = session_days.groupBy("date", *by, "session_id").agg(
        *named_columns(longest_ms="max(engagement_ms)", timed="count(engagement_ms)"),
        *sum_columns("engagement_ms", *CONVERSIONS),
    )
    daily_totals = session_totals.groupBy("date", *by).agg(
        *named_columns(
            sessions="count(*)", engaged_sessions=f"count_if(longest_ms > {engaged_ms})"
        ),
        *sum_columns("timed", "engagement_ms", *CONVERSIONS),
    )
    return daily_totals.select(
        "date",
        *by,
        "sessions",
        "engaged_sessions",
        percent("engaged_sessions", "sessions").alias("engagement_rate_pct"),
        mean_seconds("engagement_ms", "timed").alias("avg_engagement_seconds"),
        *CONVERSIONS,
        percent("cme_completions", "cme_starts").alias("cme_completion_rate_pct"),
    )


def build_daily_report(
    events: DataFrame, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
) -> DataFrame:
    """Build the ``sessions_daily`` report from any DataFrame of events."""
    return summarise_days(aggregate_session_days(events), engaged_ms).orderBy("date")


def sessions_daily(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
) -> DataFrame:
    """Return sessions, engagement, PDF downloads and module completions for each date.

    A session that crosses midnight counts on both dates, with engagement evaluated per date. Users
    who share a session ID count as one session, which is engaged if any of them is. Events with an
    invalid date are grouped under a null date. The completion rate is a ratio of event counts, so
    it can exceed 100%.
    """
    return build_daily_report(read_events(spark, data_dir, shards), engaged_ms)


def session_day_rollup(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the daily report's detail: time and conversions per date, session ID and user."""
    return aggregate_session_days(read_events(spark, data_dir, shards))
