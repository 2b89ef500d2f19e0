"""Ingestion of the original export, re-exported days and new JSON lines into the event store.

The store is written to ``web_events.parquet`` under a job's ``output_dir``, so that folder can be
the ``data_dir`` of any job that reads the event log. Rejected lines go to ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.sources import files
from readtrail.sources.export_lines import (
    ACCEPTED,
    select_accepted_events,
    validate_lines,
    select_rejected_lines,
)
from readtrail.sources.journal import Journal
from readtrail.sources.schema import QUARANTINE_SCHEMA
from readtrail.sources.shards import EventStore, get_latest_export_times
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import (
    ShardRange,
    in_shards,
    read_events,
    read_table,
    get_shard_versions,
    table_path,
)
from readtrail.sources.workspace import cached, resolve_output_folder

# Source tables in landing order. For a given day, later sources take precedence.
SOURCE_TABLES = ("web_events", "reexported_events", "export_lines")


class LandingZone:
    """A folder holding an event store, its quarantine table and a journal of landed shards."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.journal = Journal(spark, f"{folder}/journal")
        self.store = EventStore(spark, table_path(folder, "web_events"))
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["shard_date"]
        )

    def ingest(self, lines: DataFrame) -> dict[str, bool]:
        """Validate and store complete days of export lines, and return whether each day was landed.

        A day with no valid lines keeps its existing shard, so corrupt input cannot erase good data.
        """
        with cached(validate_lines(lines)) as validated_df:
            self.store.land(select_accepted_events(validated_df))
            day_status_df = validated_df.groupBy("shard_date").agg(
                *named_columns(landed=f"any(status = '{ACCEPTED}')")
            )
            landed_by_day = dict(day_status_df.collect())
            self.quarantine.replace_partitions(
                select_rejected_lines(validated_df), covering=landed_by_day.keys()
            )
        return landed_by_day

    def catch_up(
        self, data_dir: str, source_tables: Sequence[str] = SOURCE_TABLES
    ) -> dict[str, str]:
        """Land the shards whose source data changed, and return the version of each source shard.

        A day corrected by a re-export never reverts to the original export.
        """
        spark = self._spark
        versions_by_table = {
            table: get_shard_versions(spark, data_dir, table) for table in source_tables
        }

        def land_history(shards: list[str]) -> None:
            reexport_times = get_latest_export_times(self.store.table.read(shards))
            uncorrected_shards = set(shards).difference(
                reexport_times, versions_by_table.get("reexported_events", ())
            )
            history = read_events(spark, data_dir, ShardRange(shards[0], shards[-1]))
            self.store.land(history.filter(in_shards(uncorrected_shards)))

        def land_reexports(shards: list[str]) -> None:
            reexports = read_table(spark, data_dir, "reexported_events")
            self.store.apply_reexports(reexports.filter(in_shards(shards)))

        def land_lines(shards: list[str]) -> None:
            self.ingest(
                read_table(spark, data_dir, "export_lines").filter(in_shards(shards))
            )

        # Each source's version includes those of earlier sources, so it is reapplied when they are.
        versions: dict[str, str] = {}
        for table, land_fn in zip(
            SOURCE_TABLES, (land_history, land_reexports, land_lines)
        ):
            table_versions = versions_by_table.get(table, {})
            combined_versions = {
                day: f"{versions.get(day, '')}/{version}"
                for day, version in table_versions.items()
            }
            self.journal.run(land_fn.__name__, combined_versions, land_fn)
            versions |= combined_versions
        return versions


def resolve_landing_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return the landing folder, rejecting an ``output_dir`` that would overwrite the input."""
    if output_dir and files.qualify_path(spark, output_dir) == files.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            "output_dir must differ from data_dir, or the store replaces its input"
        )
    return resolve_output_folder(spark, output_dir, "landing")


def land_daily_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the export, unchanged, into a store with one shard per day, and summarise each shard.

    The latest day may receive more rows during the copy, so it is landed again at the end.
    """
    store = LandingZone(
        spark, resolve_landing_folder(spark, data_dir, output_dir)
    ).store
    store.land(read_events(spark, data_dir))
    if shards := store.shards():
        store.land(read_events(spark, data_dir, ShardRange(shards[-1], shards[-1])))
    return (
        flatten(
            store.read(),
            "shard_date",
            "param_entries",
            "user_pseudo_id",
            "event_timestamp",
        )
        .groupBy("shard_date")
        .agg(
            *measure_columns("events"),
            *sum_columns("param_entries"),
            *measure_columns("users", "first_us", "last_us"),
        )
    )


def replace_reexported_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the export, overwrite each day with its latest re-export, and compare before and after.

    Reruns on the same ``output_dir`` write only the days whose source data has changed.
    """
    zone = LandingZone(spark, resolve_landing_folder(spark, data_dir, output_dir))
    zone.catch_up(data_dir, ("web_events", "reexported_events"))

    fields = ("shard_date", "exported_at", "session_id", "engagement_time_msec")
    metrics = ("events", "sessions", "engagement_ms")
    after_df = (
        flatten(zone.store.table.read(), *fields)
        .groupBy("shard_date", "exported_at")
        .agg(*measure_columns(*metrics))
    )
    before_df = (
        read_events(spark, data_dir)
        .groupBy("shard_date")
        .agg(*named_columns(before="count(*)"))
    )
    return after_df.join(before_df, "shard_date", "left").selectExpr(
        "shard_date", "exported_at", "coalesce(before, 0) AS events_before", *metrics
    )


def ingest_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the valid JSON lines, quarantine the rest, and return the status of every line.

    The result is read back from the store and the quarantine table. See ``validate_lines`` for the
    statuses.
    """
    zone = LandingZone(spark, resolve_output_folder(spark, output_dir, "landing"))
    landed_by_day = zone.ingest(read_table(spark, data_dir, "export_lines"))
    fields = (
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "session_id",
        "page_location",
        "param_entries",
    )
    landed_df = zone.store.table.read(
        [day for day, was_landed in landed_by_day.items() if was_landed]
    )
    flattened_df = flatten(landed_df, "shard_date", *fields, having=["line_id"])
    accepted_df = flattened_df.selectExpr(
        "line_id", "shard_date", f"'{ACCEPTED}' AS status", *fields
    )
    rejected_df = zone.quarantine.read(landed_by_day).drop("raw_line")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
