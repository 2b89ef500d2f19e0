"""Streaming jobs that append events to a stored log exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.copies import (
    USER_HOUR_HASH,
    DuplicateCandidateFilter,
    day_bucket_sql,
    filter_to_user_hours,
    fingerprint_events,
    collapse_hot_duplicates,
)
from readtrail.events.fields import fingerprint, flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import parse_day
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET, with_bucket
from readtrail.sources.export_lines import (
    ACCEPTED,
    select_accepted_events,
    validate_lines,
    select_rejected_lines,
)
from readtrail.sources.schema import (
    EVENT_SCHEMA,
    QUARANTINE_SCHEMA,
    STORED_EVENT_SCHEMA,
)
from readtrail.sources.stored import BatchLog, collect_distinct_values
from readtrail.sources.workspace import (
    cached,
    resolve_output_folder,
    limit_split_size,
    release,
)
from readtrail.streaming.base import DAY_FOLDERS, StreamJob, day_folder, read_in_batches


class LineIngest(StreamJob):
    """Append valid export lines to ``events`` and invalid ones to ``quarantine``, by shard."""

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(validate_lines(lines), folder)
        self.events = BatchLog(
            self.spark,
            f"{folder}/events",
            STORED_EVENT_SCHEMA,
            "shard_date",
            ["event_name"],
        )
        self.quarantine = BatchLog(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, "shard_date"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as validated_df:
            self.events.append(batch_id, select_accepted_events(validated_df))
            self.quarantine.append(batch_id, select_rejected_lines(validated_df))

    def result(self) -> DataFrame:
        accepted_df = flatten(self.events.read(), "shard_date", "engagement_time_msec")
        return (
            accepted_df.withColumn("status", F.lit(ACCEPTED))
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("shard_date", "status")
            .agg(
                *named_columns(line_count="count(*)"), *measure_columns("engagement_ms")
            )
        )


class EventDeduplicator(StreamJob):
    """Deduplicate the stream, appending the first occurrence of each event to ``events``.

    A watermark would miss late duplicates, and state without one would grow as large as the log,
    so the output log itself serves as the deduplication state. It is partitioned by the day of the
    event timestamp, falling back to the event date, so duplicates share a partition. Each batch
    scans a few columns of the affected partitions once and filters them to its own users and
    hours. Events that cannot be duplicates are written without a shuffle; the remaining candidates
    are compared with the stored fingerprints in a single shuffle.
    """

    def __init__(self, events: DataFrame, folder: str) -> None:
        fallback_day = F.pmod(F.unix_date(parse_day("event_date")), F.lit(DAY_FOLDERS))
        day = F.coalesce(F.expr(day_folder("event_timestamp")), fallback_day, F.lit(0))
        super().__init__(events.select(*EVENT_SCHEMA.names, day.alias("day")), folder)
        schema = self._with_fingerprint(self.prepared).schema
        self.events = BatchLog(
            self.spark, f"{folder}/events", schema, "day", ["event_name"]
        )

    @staticmethod
    def _with_fingerprint(events: DataFrame) -> DataFrame:
        return events.withColumn("fingerprint", fingerprint())

    def _seen_near(self, fingerprints_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the events from earlier batches that the current batch may duplicate."""
        days = set(collect_distinct_values(fingerprints_df, "day")) & set(
            map(int, self.events.partitions())
        )
        history_df = self.events.read(days).filter(f"batch < {batch_id}")
        if not days:
            return history_df
        return filter_to_user_hours(
            history_df,
            fingerprints_df.filter(F.col("day").isin(days)),
            "day",
            "fingerprint",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        fingerprints_df = fingerprint_events(batch, "day", user_hour=USER_HOUR_HASH)
        history_df = self._seen_near(fingerprints_df, batch_id)
        candidate_filter = DuplicateCandidateFilter(fingerprints_df, history_df)
        unique_df, candidates_df = candidate_filter.split(batch)
        incoming_df = self._with_fingerprint(
            collapse_hot_duplicates(candidates_df).drop("copies")
        )
        stored_df = candidate_filter.suspects(history_df).select("day", "fingerprint")
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        # Stored fingerprints have a null shard_date, so they sort before any incoming duplicate.
        dedup_window = Window.partitionBy("day", BUCKET, "fingerprint").orderBy(
            "shard_date"
        )
        deduplicated_df = (
            with_bucket(combined_df, day_bucket_sql(batch, "fingerprint"))
            .repartition("day", BUCKET)
            .withColumn("place", F.row_number().over(dedup_window))
            .filter("place = 1 AND shard_date IS NOT NULL")
        )
        new_events_df = self._with_fingerprint(unique_df).unionByName(
            deduplicated_df.select(*incoming_df.columns)
        )
        self.events.append(batch_id, new_events_df, regroup=False)
        candidate_filter.release()
        release(fingerprints_df, history_df, candidates_df)

    def catch_up(self) -> DataFrame:
        with limit_split_size(self.spark):
            return super().catch_up()

    def result(self) -> DataFrame:
        return (
            flatten(
                self.events.read(), "event_date", "event_name", "engagement_time_msec"
            )
            .groupBy("event_date", "event_name")
            .agg(*measure_columns("events", "engagement_ms"))
        )


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Parse, validate and store streamed export lines; return counts per shard and status."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/line_ingest"
    lines = read_in_batches(spark, data_dir, "export_lines", batches, folder)
    return LineIngest(lines, folder).catch_up()


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Deduplicate streamed events, however late duplicates arrive, and summarise the output log."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/deduplication"
    events = read_in_batches(spark, data_dir, "web_events", batches, folder)
    return EventDeduplicator(events, folder).catch_up()
