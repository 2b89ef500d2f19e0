"""Windowed streaming aggregations, held in Spark's state store and upserted into a table.

State grows with the time range rather than event volume, so by default there is no watermark and
all late events are counted. Set ``watermark_delay``, e.g. ``"7 days"``, to bound the state at the
cost of dropping events that arrive later than that.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.analysis.sketches import user_sketch_sql
from readtrail.analysis.taxonomy import with_taxonomy_category
from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import read_taxonomy
from readtrail.sources.workspace import cached, resolve_output_folder
from readtrail.streaming.base import StreamJob, read_stream, week_number


class WindowTotals(StreamJob):
    """Maintain the ``totals`` table, with one row per tumbling ``event_time`` window and key."""

    output_mode = "update"

    def __init__(
        self,
        flat_df: DataFrame,
        folder: str,
        window_duration: str,
        keys: list[str],
        aggregations: list[Column],
        watermark_delay: str | None,
    ) -> None:
        if watermark_delay:
            flat_df = flat_df.withWatermark("event_time", watermark_delay)
        week_sql = week_number("unix_micros(window.start)")
        windowed_df = (
            flat_df.groupBy(F.window("event_time", window_duration), *keys)
            .agg(*aggregations)
            .selectExpr("window.start", "* EXCEPT (window)", f"{week_sql} AS week")
        )
        super().__init__(windowed_df, folder)
        self._keys = ["start", *keys]
        self.totals = StoredTable(
            self.spark, f"{folder}/totals", windowed_df.schema, ["week"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates_df:
            # Force evaluation even if the batch is already stored: Spark commits a batch's state
            # only when the batch is computed.
            updates_df.count()
            self.totals.upsert(batch_id, updates_df, self._keys)


class HourlyContent(WindowTotals):
    """Aggregate views, downloads and module activity per hour and catalogue category."""

    def __init__(
        self,
        events: DataFrame,
        taxonomy: DataFrame,
        folder: str,
        watermark_delay: str | None = None,
    ) -> None:
        flat_df = flatten(
            events,
            "event_name",
            "engagement_time_msec",
            having=["event_time", "page_path"],
        )
        count_measures = (
            "events",
            "page_views",
            "pdf_downloads",
            "cme_starts",
            "cme_completions",
        )
        super().__init__(
            with_taxonomy_category(flat_df, taxonomy),
            folder,
            "1 hour",
            ["content_category"],
            measure_columns(*count_measures, "engagement_ms"),
            watermark_delay,
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("week").withColumnRenamed("start", "hour_start")


class ActiveUsers(WindowTotals):
    """Estimate distinct users per sliding window.

    ``window_duration`` must be a multiple of ``slide_duration``. Each event updates only the HLL
    sketch for its slide interval, and the sketches are merged into windows at read time.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        window_duration: str = "30 minutes",
        slide_duration: str = "10 minutes",
        watermark_delay: str | None = None,
    ) -> None:
        flat_df = flatten(events, having=["event_time", "user_pseudo_id"])
        aggregations = named_columns(events="count(*)", users=user_sketch_sql())
        super().__init__(
            flat_df, folder, slide_duration, [], aggregations, watermark_delay
        )
        self._window = F.window("step_start", window_duration, slide_duration)

    def result(self) -> DataFrame:
        active_users_sql = "hll_sketch_estimate(hll_union_agg(users))"
        return (
            self.totals.read()
            .withColumnRenamed("start", "step_start")
            .groupBy(self._window)
            .agg(*named_columns(events="sum(events)", active_users=active_users_sql))
            .selectExpr("window.start AS window_start", "events", "active_users")
        )


def stream_hourly_content(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed views, downloads and module activity per UTC hour and category."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/hourly_content"
    events = read_stream(spark, data_dir, "web_events")
    return HourlyContent(events, read_taxonomy(spark, data_dir), folder).catch_up()


def stream_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active users from the stream in 30-minute windows that slide every 10 minutes."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/active_users"
    return ActiveUsers(read_stream(spark, data_dir, "web_events"), folder).catch_up()
