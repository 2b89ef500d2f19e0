"""Plain Parquet tables with idempotent writes that are safe to retry after a failure."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from readtrail.sources import files

# Files with fewer rows than this are small enough to justify a shuffle to compact them.
SMALL_FILE_ROWS = 10_000


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date or bucket id."""
    return [row[0] for row in df.select(column).distinct().collect()]


def needs_repartition(task_days: DataFrame) -> bool:
    """Return whether to shuffle before a write partitioned by day.

    ``task_days`` holds the ``task`` and ``day`` of each row. A shuffle is needed if the average
    task spans more than two days and most rows would be written to small files.
    """
    many_days_per_task = "count(*) > 2 * count(DISTINCT task)"
    mostly_small_files = (
        f"2 * sum(IF(count < {SMALL_FILE_ROWS}, count, 0)) > sum(count)"
    )
    return (
        task_days.groupBy("task", "day")
        .count()
        .selectExpr(f"{many_days_per_task} AND {mostly_small_files}")
        .first()[0]
    )


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table that any tool can read without this library.

    ``sort_by`` sorts the rows within each file, so that filters on those columns skip row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the files of the others.

        Returns an empty DataFrame if the table has never been written.
        """
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            requested = set(map(str, partitions))
            paths = [
                self._folder(value) for value in self.partitions() if value in requested
            ]
        if not paths:
            return self._empty()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of the first partition column, parsed from the folder names."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def overwrite(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the entire table. ``df`` must not read from this table."""
        self._write(self._regrouped(df) if regroup else df, "static")

    def replace_partitions(
        self, df: DataFrame, covering: Collection = (), regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Partitions listed in ``covering`` are truncated if ``df`` has no rows for them. Pass
        ``regroup=False`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        self._write(self._regrouped(df) if regroup else df, "dynamic")
        if covering:
            for value in set(covering).difference(
                collect_distinct_values(df, self.partition_by[0])
            ):
                self._write_empty_partition(str(value))

    def has_merged(self, batch_id: int) -> bool:
        """Return whether ``merge`` has committed this batch."""
        return files.exists(self.spark, f"{self.path}.merges/done/{batch_id}")

    def merge(
        self,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
    ) -> None:
        """Rewrite the given partitions, or an unpartitioned table, by applying ``transform``.

        Each batch is applied exactly once, provided that a failed batch is retried before the
        next. The result is staged before the table is modified, so a retry copies the staged rows
        instead of transforming a table that may be partially overwritten.
        """
        if self.has_merged(batch_id) or (partitions is not None and not partitions):
            return
        log_dir = f"{self.path}.merges"
        if not files.exists(self.spark, f"{log_dir}/done"):
            self.overwrite(transform(self._empty()))
        else:
            staging = StoredTable(self.spark, f"{log_dir}/rows", self.schema)
            if not files.exists(self.spark, f"{log_dir}/staged/{batch_id}"):
                staging.overwrite(transform(self.read(partitions)))
                files.mark(self.spark, f"{log_dir}/staged/{batch_id}")
            if partitions is None:
                self.overwrite(staging.read())
            else:
                self.replace_partitions(staging.read(), covering=partitions)
        files.mark(self.spark, f"{log_dir}/done/{batch_id}")

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Run ``merge`` with a generated batch id, for small tables whose updates have none."""
        batch_id = len(files.list_names(self.spark, f"{self.path}.merges/done"))
        if files.exists(self.spark, f"{self.path}.merges/staged/{batch_id}"):
            self.merge(batch_id, lambda df: df)
            batch_id += 1
        self.merge(batch_id, transform)

    def upsert(self, batch_id: int, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates``, replacing existing rows that match on non-null ``keys``.

        The keys must determine the partition; only affected partitions are rewritten.
        """
        self.merge(
            batch_id,
            lambda existing: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
            collect_distinct_values(updates, self.partition_by[0]),
        )

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def _write_empty_partition(self, value: str) -> None:
        if value in self.partitions():
            empty_df = self._empty().drop(*self.partition_by)
            empty_df.write.parquet(self._folder(value), mode="overwrite")

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing one file per task per partition.

        Unlike repartitioning, rebalancing splits a skewed partition into many well-sized files.
        """
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


class BatchLog:
    """An append-only table, partitioned by batch id so that appends are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        batch_schema = StructType([*schema, StructField("batch", LongType())])
        partition_columns = [partition_by, "batch"] if partition_by else ["batch"]
        self._table = StoredTable(spark, path, batch_schema, partition_columns, sort_by)

    def append(self, batch_id: int, df: DataFrame, regroup: bool = True) -> None:
        batch_df = df.selectExpr("*", f"{batch_id}L AS batch")
        has_data_partitions = len(self._table.partition_by) > 1
        self._table.replace_partitions(
            batch_df, regroup=regroup and has_data_partitions
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or those in the given partitions, including the ``batch`` id column."""
        return self._table.read(partitions)

    def partitions(self) -> list[str]:
        """List the partitions written by any batch, without scanning any data."""
        return self._table.partitions()
