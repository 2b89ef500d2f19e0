"""Impact of duplicate events and bot traffic on the daily report."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.operators.lookup import join_lookup
from readtrail.quality.audits import (
    BOT_MIN_PAGE_LOADS,
    BOT_WINDOW_SECONDS,
    find_peak_activity_windows,
)
from readtrail.reports.sessions import CONVERSIONS, SESSION_DAY_KEYS, summarise_days
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.sources.workspace import materialise

_EVENT_FIELDS = (
    *SESSION_DAY_KEYS,
    "event_name",
    "event_timestamp",
    "engagement_time_msec",
)


def _session_days_before_and_after_dedup(distinct_events: DataFrame) -> DataFrame:
    metrics = {
        "engagement_ms": "engagement_time_msec",
        **{name: f"int({condition})" for name, condition in CONVERSIONS.items()},
    }
    return (
        distinct_events.filter("session_id IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, 'as reported', copies, 'without copies', 1L) AS (log, weight)",
        )
        .selectExpr(
            "log",
            *SESSION_DAY_KEYS,
            *(f"weight * {metrics[name]} AS {name}" for name in metrics),
        )
        .groupBy("log", *SESSION_DAY_KEYS)
        .agg(*sum_columns(*metrics))
    )


def cleaning_impact(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    bot_min_loads: int = BOT_MIN_PAGE_LOADS,
) -> DataFrame:
    """Return three versions of the daily report: raw, deduplicated, and deduplicated without bots.

    The reports count every delivered row, so this shows what cleaning the log would change.
    Duplicates and bots are detected only within ``shards``. All three versions share one scan.
    """
    distinct_events = materialise(
        flatten(read_events(spark, data_dir, shards), "fingerprint", *_EVENT_FIELDS)
        .groupBy("fingerprint", *_EVENT_FIELDS)
        .agg(*named_columns(copies="count(*)"))
        .drop("fingerprint")
    )
    peak_windows = find_peak_activity_windows(
        distinct_events, BOT_WINDOW_SECONDS, bot_min_loads
    )
    bots = materialise(
        peak_windows.filter("suspected").select("user_pseudo_id", "suspected")
    )
    session_days = _session_days_before_and_after_dedup(distinct_events)
    is_clean = "log = 'without copies' AND suspected IS NULL"
    version_labels = (
        f"IF({is_clean}, array(log, 'without copies and robots'), array(log))"
    )
    versions = join_lookup(session_days, bots, ["user_pseudo_id"], "left").selectExpr(
        "* EXCEPT (log)", f"explode({version_labels}) AS log"
    )
    return summarise_days(versions, by=["log"]).orderBy("date", "log")
