"""Readers for the input tables in a data directory, and date ranges of daily shards."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.sources import files
from readtrail.sources.schema import EVENT_SCHEMA, PAYLOAD_SCHEMA, TABLE_SCHEMAS

# Matches a daily export file or folder from the collector, capturing its shard date and format.
_DAILY_EXPORT_PATTERN = r"events_([0-9]{8})(?:\.(parquet|orc|json)(?:\.gz)?)?"


def shard_name(day: date) -> str:
    """Format a date as a YYYYMMDD shard name."""
    return day.isoformat().replace("-", "")


def in_shards(shards: Iterable[str]) -> Column:
    """Return a predicate that matches rows whose ``shard_date`` is in ``shards``."""
    return F.col("shard_date").isin(list(shards))


@dataclass(frozen=True)
class ShardRange:
    """An inclusive range of daily shards from ``first`` to ``last``, both in YYYYMMDD format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        for shard in (self.first, self.last):
            if shard_name(date.fromisoformat(shard)) != shard:
                raise ValueError(f"a shard is named YYYYMMDD, not {shard!r}")
        if self.first > self.last:
            raise ValueError(f"the range {self.first} to {self.last} holds no day")

    def __contains__(self, shard: str) -> bool:
        return self.first <= shard <= self.last

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a range from ``FIRST:LAST`` or a single shard name."""
        first, _, last = text.partition(":")
        return cls(first, last or first)

    @classmethod
    def ending(cls, as_of: date, days: int) -> Self:
        """Return the range of the last ``days`` shards up to and including ``as_of``."""
        return cls(shard_name(as_of - timedelta(days=days - 1)), shard_name(as_of))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this range. Tables partitioned by shard get partition pruning."""
        return df.filter(
            f"shard_date >= '{self.first}' AND shard_date <= '{self.last}'"
        )


# Default reporting period, and default end date for "last N days" lookback windows.
REPORTING_PERIOD = ShardRange("20201101", "20210131")
REPORTING_DAY = date.fromisoformat(REPORTING_PERIOD.last)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path: a Parquet file, or a folder optionally partitioned by shard."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def _has_daily_exports(spark: SparkSession, data_dir: str) -> bool:
    return not files.exists(spark, table_path(data_dir, "web_events"))


def _shard_date_expr(path_column: str) -> str:
    return f"regexp_extract({path_column}, r'.*/{_DAILY_EXPORT_PATTERN}(/|$)') AS shard_date"


def get_shard_versions(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, str]:
    """Return a fingerprint per shard that changes when any file containing its rows changes.

    If the table is partitioned by shard, only file metadata is read.
    Only the event log is required; any other missing table is treated as having no shards.
    """
    path = table_path(data_dir, table)
    if table == "web_events" and _has_daily_exports(spark, data_dir):
        source_df = spark.read.load(
            f"{data_dir}/events_*", "binaryFile", recursiveFileLookup=True
        )
        shard_date = _shard_date_expr("path")
    elif any(name.startswith("shard_date=") for name in files.list_names(spark, path)):
        source_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        shard_date = "regexp_extract(path, '.*/shard_date=([0-9]{8})/') AS shard_date"
    elif files.exists(spark, path):
        source_df = read_table(spark, data_dir, table)
        shard_date = "shard_date"
    else:
        return {}
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    shard_files = (
        source_df.selectExpr(shard_date, f"{file_hash} AS file")
        .filter("shard_date != ''")
        .distinct()
    )
    return dict(
        shard_files.groupBy("shard_date").agg(F.hex(F.bit_xor("file"))).collect()
    )


def read_daily_exports(
    spark: SparkSession, folder: str, shards: ShardRange | None = None
) -> DataFrame:
    """Union a folder's ``events_YYYYMMDD`` tables, pruning out-of-range days before file listing.

    Each is Parquet unless its name ends in ``.orc``, ``.json`` or ``.json.gz``. Malformed JSON
    fails the read; deliver such days as export lines instead to have their bad lines quarantined.
    """
    matches = (
        re.fullmatch(_DAILY_EXPORT_PATTERN, name)
        for name in files.list_names(spark, folder)
    )
    exports = [match for match in matches if match]
    if not exports:
        raise FileNotFoundError(
            f"{folder} holds neither web_events.parquet nor events_YYYYMMDD"
        )
    paths_by_format = defaultdict(list)
    for name, shard, file_format in (export.group(0, 1, 2) for export in exports):
        if shards is None or shard in shards:
            paths_by_format[file_format or "parquet"].append(f"{folder}/{name}")

    events = spark.createDataFrame([], EVENT_SCHEMA).limit(0)
    for file_format, paths in paths_by_format.items():
        export_df = spark.read.load(paths, file_format, PAYLOAD_SCHEMA, mode="FAILFAST")
        events = events.union(
            export_df.selectExpr("*", _shard_date_expr("_metadata.file_path"))
        )
    return events


def read_events(
    spark: SparkSession, data_dir: str, shards: ShardRange | None = None
) -> DataFrame:
    """Read all events or a shard range from ``web_events``, falling back to daily exports."""
    if _has_daily_exports(spark, data_dir):
        return read_daily_exports(spark, data_dir, shards)
    events = read_table(spark, data_dir, "web_events")
    return shards.select(events) if shards else events


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the editorial content taxonomy, which has one row per page."""
    return read_table(spark, data_dir, "content_taxonomy")
