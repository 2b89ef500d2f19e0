"""The event store: the event log partitioned by delivery date."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.sources import files
from readtrail.sources.schema import EVENT_SCHEMA, STORED_EVENT_SCHEMA
from readtrail.sources.stored import StoredTable, needs_repartition
from readtrail.sources.tables import ShardRange, in_shards
from readtrail.sources.workspace import limit_split_size

# Maps each SparkSession to the store path its views read and the callback that refreshes them.
_refresh_callbacks: dict[SparkSession, tuple[str, Callable[[], object]]] = {}


def get_latest_export_times(df: DataFrame) -> dict[str, int]:
    """Return the latest export time, in epoch microseconds, for each re-exported shard."""
    by_shard = df.filter("exported_at IS NOT NULL").groupBy("shard_date")
    return dict(by_shard.agg(F.unix_micros(F.max("exported_at"))).collect())


def filter_by_deliveries(
    reexports: DataFrame, deliveries: Mapping[str, int]
) -> DataFrame:
    """Filter re-exports to ``deliveries``, a mapping of shard date to export time."""
    delivery_key = F.expr("concat(shard_date, ' ', unix_micros(exported_at))")
    is_selected = delivery_key.isin(
        [f"{shard} {ts}" for shard, ts in deliveries.items()]
    )
    return reexports.filter(in_shards(deliveries) & is_selected)


class EventStore:
    """Events partitioned by ``shard_date``. Reloading a day overwrites only that partition.

    Files are sorted by event name, so jobs that filter on a few event types skip most row groups.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._name = files.qualify_path(spark, path)
        self.table = StoredTable(
            spark,
            path,
            STORED_EVENT_SCHEMA,
            ["shard_date"],
            ["event_name", "event_timestamp"],
        )

    def land(self, events: DataFrame) -> None:
        """Add or overwrite the partition of each shard in ``events``. Shards must be complete.

        Exports are usually ordered by date, in which case they are written without a shuffle.
        """
        task_days = events.selectExpr(
            "spark_partition_id() AS task", "shard_date AS day"
        )
        with limit_split_size(events.sparkSession):
            self.table.replace_partitions(events, regroup=needs_repartition(task_days))
        for session, (store_path, refresh) in list(_refresh_callbacks.items()):
            if (
                session.sparkContext is self.table.spark.sparkContext
                and store_path == self._name
            ):
                refresh()

    def follow(self, refresh: Callable[[], object]) -> None:
        """Call ``refresh`` now, and after any session in this application lands shards here.

        A DataFrame caches its file listing on creation, so views need refreshing to see new data.
        Each SparkSession can follow only one store at a time.
        """
        refresh()
        _refresh_callbacks[self.table.spark] = self._name, refresh

    def apply_reexports(self, reexports: DataFrame) -> None:
        """Write each shard's latest re-export, unless the store already has a newer one.

        A re-export that is already stored is rewritten, which repairs an interrupted write.
        """
        incoming_times = get_latest_export_times(reexports)
        stored_times = get_latest_export_times(self.table.read(incoming_times))
        deliveries = {
            shard: ts
            for shard, ts in incoming_times.items()
            if ts >= stored_times.get(shard, ts)
        }
        self.land(filter_by_deliveries(reexports, deliveries))

    def shards(self) -> list[str]:
        """List the stored shard dates in ascending order, without scanning any data."""
        return self.table.partitions()

    def read(self, shards: ShardRange | None = None) -> DataFrame:
        """Read all shards, or those in the given range, with the event schema."""
        partitions = (
            [shard for shard in self.shards() if shard in shards] if shards else None
        )
        return self.table.read(partitions).select(*EVENT_SCHEMA.names)
