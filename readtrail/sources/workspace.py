"""Scratch storage in the checkpoint directory shared by all executors."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from readtrail.sources import files

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Events are roughly 30 times larger in task memory than in Parquet.
SPLIT_BYTES = 16 * 1024**2

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. On a cluster a temporary folder would be a different
    one on each machine, and would vanish with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="readtrail-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    folder = (
        output_dir or f"{get_checkpoint_root(spark)}/readtrail-{job_name}-{uuid4().hex}"
    )
    log.info("storing tables in %s", folder)
    return folder


@cache
def _scratch_folder_for_root(spark: SparkSession, root: str) -> str:
    folder = f"{root}/readtrail-scratch-{uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder


def get_scratch_folder(spark: SparkSession) -> str:
    """Return a folder under the checkpoint directory that is deleted on application exit."""
    return _scratch_folder_for_root(spark, get_checkpoint_root(spark))


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table, kept until application exit, and read it back.

    This truncates lineage, so losing an executor recomputes only the current step, and stops
    multiple consumers from rescanning the event log. The planner also gets an accurate table size.
    """
    spark = rows.sparkSession
    path = f"{get_scratch_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the scratch files of tables from ``materialise``. Other DataFrames are ignored."""
    for table in tables:
        if path := _scratch_paths.pop(table, None):
            files.remove_owned_folder(table.sparkSession, path)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it ends, instead of waiting for garbage collection.

    A job with materialised steps then needs only enough shuffle disk space for its largest step.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_split_size(
    spark: SparkSession, max_split_bytes: int = SPLIT_BYTES
) -> AbstractContextManager[None]:
    """Cap the input split size so that each task can sort its events for writing without a spill."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    configured_bytes = java_utils.byteStringAsBytes(
        spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    )
    return _override_conf(
        spark, _MAX_PARTITION_BYTES_CONF, str(min(configured_bytes, max_split_bytes))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
