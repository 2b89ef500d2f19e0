"""Snapshots of the reporting views as new data lands in the underlying event store."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.reports.suite import (
    REPORTS,
    build_all_reports,
    unpivot_reports,
    create_views,
)
from readtrail.sources.shards import EventStore
from readtrail.sources.tables import (
    REPORTING_PERIOD,
    ShardRange,
    read_events,
    read_table,
    shard_name,
    table_path,
)
from readtrail.sources.workspace import materialise, resolve_output_folder

# These views end in a global sort, which computes its input twice to sample the range boundaries.
_RANGE_SORTED_VIEWS = ("sessions_daily", "traffic_source")


def _read_view_unordered(spark: SparkSession, name: str) -> DataFrame:
    """Read a view in arbitrary order. The REBALANCE hint lets Spark eliminate a global sort."""
    hint = (
        f"/*+ REBALANCE({REPORTS[name].item_column}) */"
        if name in _RANGE_SORTED_VIEWS
        else ""
    )
    return spark.sql(f"SELECT {hint} * FROM v_{name}")


def live_reporting_views(
    spark: SparkSession,
    data_dir: str,
    initial_end_date: date = date(2020, 12, 31),
    shards: ShardRange = REPORTING_PERIOD,
) -> DataFrame:
    """Snapshot the views' metrics after the initial load, the remaining days and the re-exports.

    The views are defined once, over a new store with the days up to ``initial_end_date``. Later
    steps only land data, which shows how late-arriving rows and corrections change each metric.
    """
    store = EventStore(
        spark, table_path(resolve_output_folder(spark, None, "views"), "web_events")
    )
    events = read_events(spark, data_dir)
    in_initial_load = F.col("shard_date") <= shard_name(initial_end_date)

    def take_snapshot(snapshot_id: int) -> DataFrame:
        metrics = unpivot_reports(
            {name: _read_view_unordered(spark, name) for name in REPORTS}
        )
        return materialise(metrics.selectExpr(f"{snapshot_id}L AS moment", "*"))

    store.land(events.filter(in_initial_load))
    store.follow(lambda: create_views(build_all_reports(store.read(shards))))
    snapshots = [take_snapshot(1)]
    store.land(events.filter(~in_initial_load))
    snapshots.append(take_snapshot(2))
    store.apply_reexports(read_table(spark, data_dir, "reexported_events"))
    snapshots.append(take_snapshot(3))
    return reduce(DataFrame.union, snapshots)
