"""Traffic source report: session attribution and outcomes by source and medium."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.functions.labels import CHANNEL_RULES, ChannelRule, channel_group
from readtrail.functions.rates import mean_seconds, percent
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.vocabulary import (
    ENGAGEMENT_THRESHOLD_MS,
    IS_SESSION_START,
    SESSION_START,
    SESSION_KEYS,
)

# Source/medium pairs with fewer sessions are excluded from the report.
MIN_SOURCE_SESSIONS = 20

_OUTCOME_COLUMNS = ("engagement_ms", "cme_completions", "cme_starts")


def _select_session_events(events: DataFrame) -> DataFrame:
    fields = ("event_name", "source", "medium", "engagement_time_msec")
    return flatten(events, *fields, having=["session_id"])


def attribute_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session id and starting source/medium, with the id's total outcomes.

    Session starts and other events are aggregated in a single scan to avoid a self-join. Each
    window partition then holds one row per source/medium, however many events the id has.
    """
    attribution_columns = named_columns(
        started=IS_SESSION_START,
        source=f"IF({IS_SESSION_START}, source, NULL)",
        medium=f"IF({IS_SESSION_START}, medium, NULL)",
    )
    partial_totals = (
        _select_session_events(events)
        .groupBy("session_id", *attribution_columns)
        .agg(*measure_columns("starts", *_OUTCOME_COLUMNS))
    )
    session_window = Window.partitionBy("session_id")
    return (
        partial_totals.withColumns(
            {name: F.sum(name).over(session_window) for name in _OUTCOME_COLUMNS}
        )
        .filter("started")
        .drop("started")
    )


def build_traffic_report(
    events: DataFrame,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    min_sessions: int = MIN_SOURCE_SESSIONS,
    rules: Sequence[ChannelRule] = CHANNEL_RULES,
) -> DataFrame:
    """Build the ``traffic_source`` report from a DataFrame of events."""
    source_totals = (
        attribute_sessions(events)
        .groupBy("source", "medium")
        .agg(
            *named_columns(
                sessions="count(*)",
                engaged_sessions=f"count_if(engagement_ms > {engaged_ms})",
                timed="sum(IF(engagement_ms IS NULL, 0, starts))",
                # Both factors are large for a hot session id, so the product can overflow a long.
                engagement_ms="sum(engagement_ms * CAST(starts AS decimal(17, 0)))",
                cme_completions="sum(cme_completions * starts)",
                cme_starts="sum(cme_starts * starts)",
            )
        )
        .filter(f"sessions >= {min_sessions}")
    )
    return source_totals.select(
        "source",
        "medium",
        channel_group(rules=rules).alias("channel_group"),
        "sessions",
        "engaged_sessions",
        percent("engaged_sessions", "sessions").alias("engagement_rate_pct"),
        mean_seconds("engagement_ms", "timed").alias("avg_engagement_seconds"),
        "cme_completions",
        "cme_starts",
        percent("cme_completions", "cme_starts").alias("cme_completion_rate_pct"),
    ).orderBy(F.desc("sessions"), "source", "medium")


def traffic_source(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    min_sessions: int = MIN_SOURCE_SESSIONS,
) -> DataFrame:
    """Return sessions, engagement and module completions per source, medium and channel.

    Each ``session_start`` is credited with its session id's outcomes across all users and days. An
    id with two starts counts as one session but its outcomes are counted twice, and an id with no
    start is excluded. Use ``campaign_performance`` to avoid double counting.
    """
    return build_traffic_report(
        read_events(spark, data_dir, shards), engaged_ms, min_sessions
    )


def session_sources(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return each session start in ``shards`` with its date, source, medium, campaign and channel.

    Defaults to the reporting period, like the traffic report.
    """
    session_starts = only(read_events(spark, data_dir, shards), SESSION_START)
    return flatten(
        session_starts,
        *SESSION_KEYS,
        "date",
        "source",
        "medium",
        "campaign",
        "channel_group",
    )


def session_metrics(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return engagement time, module starts and module completions per session id.

    Includes ids with no session start. Defaults to the reporting period, like the traffic report.
    """
    events = _select_session_events(read_events(spark, data_dir, shards))
    return events.groupBy("session_id").agg(*measure_columns(*_OUTCOME_COLUMNS))


def attributed_sessions(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the traffic report's detail rows: outcomes per session id and source/medium."""
    return attribute_sessions(read_events(spark, data_dir, shards))
