"""Streaming session metrics.

A late event can update any session, so sessions could never be evicted from a state store. They
are stored in tables instead, which each batch updates incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten
from readtrail.events.measures import MEASURES, measure_columns
from readtrail.functions.dates import MINUTE_US, is_in_dates
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET, time_bucket, with_bucket
from readtrail.operators.sequences import merge_intervals
from readtrail.reports.sessions import (
    sum_session_day_metrics,
    extract_session_day_metrics,
    summarise_days,
)
from readtrail.sources.layered import LayeredTable
from readtrail.sources.stored import BatchLog, StoredTable
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange
from readtrail.sources.workspace import cached, resolve_output_folder
from readtrail.streaming.base import StreamJob, read_stream
from readtrail.vocabulary import ENGAGEMENT_THRESHOLD_MS


class DailySessions(StreamJob):
    """Append batch aggregates to ``session_days`` and recompute affected dates in ``report``."""

    def __init__(
        self, events: DataFrame, folder: str, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
    ) -> None:
        super().__init__(extract_session_day_metrics(events), folder)
        self._engaged_ms = engaged_ms
        totals_df = self._totals(self.prepared)
        self.session_days = BatchLog(
            self.spark, f"{folder}/session_days", totals_df.schema, "week", ["date"]
        )
        self.report = StoredTable(
            self.spark, f"{folder}/report", summarise_days(totals_df).schema
        )

    @staticmethod
    def _totals(metrics_df: DataFrame) -> DataFrame:
        week_sql = "coalesce(floor(unix_date(date) / 7), 0)"
        return sum_session_day_metrics(metrics_df).selectExpr(
            "*", f"{week_sql} AS week"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._totals(batch)) as totals_df:
            self.session_days.append(batch_id, totals_df)
            week_by_date = dict(totals_df.select("date", "week").distinct().collect())
        is_affected_date = is_in_dates("date", week_by_date.keys())
        partial_totals_df = self.session_days.read(week_by_date.values()).filter(
            is_affected_date
        )
        recomputed_df = summarise_days(
            sum_session_day_metrics(partial_totals_df), self._engaged_ms
        )
        self.report.merge(
            batch_id,
            lambda stored_df: stored_df.filter(~is_affected_date).union(recomputed_df),
        )

    def result(self) -> DataFrame:
        return self.report.read().orderBy("date")


class InactivitySessions(StreamJob):
    """Maintain the ``sessions`` table, merging partial sessions across batches."""

    _TOTALS = ("events", "page_views", "engagement_ms")

    def __init__(self, events: DataFrame, folder: str, gap_minutes: int = 30) -> None:
        required_columns = ["user_pseudo_id", "event_timestamp"]
        flat_df = flatten(
            events, "event_name", "engagement_time_msec", having=required_columns
        )
        super().__init__(flat_df, folder)
        self._gap_us = gap_minutes * MINUTE_US
        schema = self._sessions(self._bursts(flat_df)).schema
        self.sessions = LayeredTable(
            self.spark, f"{folder}/sessions", schema, self._sessions
        )

    def _bursts(self, flat_df: DataFrame) -> DataFrame:
        """Pre-aggregate events into one interval per user and time bucket.

        A bucket is no wider than the gap, so its events share a session regardless of order.
        """
        return (
            with_bucket(flat_df, time_bucket("event_timestamp", self._gap_us))
            .groupBy("user_pseudo_id", BUCKET)
            .agg(
                *named_columns(
                    start_us=MEASURES["first_us"], end_us=MEASURES["last_us"]
                ),
                *measure_columns(*self._TOTALS),
            )
            .drop(BUCKET)
        )

    def _sessions(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df, ["user_pseudo_id"], self._gap_us, self._TOTALS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(batch_id, self._bursts(batch))

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_sessions_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: ShardRange = REPORTING_PERIOD,
) -> DataFrame:
    """Maintain the daily sessions report from the stream; late events update earlier dates."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/daily_sessions"
    events = shards.select(read_stream(spark, data_dir, "web_events"))
    return DailySessions(events, folder).catch_up()


def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionise events by inactivity gap, ignoring the collector's session ids.

    A pause of exactly the gap does not split a session, and a late event can merge two sessions.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/inactivity_sessions"
    events = read_stream(spark, data_dir, "web_events")
    return InactivitySessions(events, folder, gap_minutes).catch_up()
