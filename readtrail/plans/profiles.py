"""Lifetime user profiles, updated incrementally from new shards."""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.sources import files
from readtrail.sources.layered import LayeredTable
from readtrail.sources.stored import BatchLog, collect_distinct_values
from readtrail.sources.tables import in_shards, read_events
from readtrail.sources.workspace import resolve_output_folder
from readtrail.vocabulary import SESSION_KEYS

_TOTALS = """
    user_pseudo_id string, first_us bigint, last_us bigint, events bigint, engagement_ms bigint,
    cme_completions bigint, login struct<event_timestamp: bigint, user_id: string>
"""


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    fields = (
        "session_id",
        "event_timestamp",
        "event_name",
        "engagement_time_msec",
        "user_id",
    )
    is_logged_in = "event_timestamp IS NOT NULL AND user_id IS NOT NULL"
    return (
        flatten(events, *fields, having=["user_pseudo_id"])
        .groupBy(*SESSION_KEYS)
        .agg(
            *measure_columns(
                "first_us", "last_us", "events", "engagement_ms", "cme_completions"
            ),
            *named_columns(
                login=f"max(struct(event_timestamp, user_id)) FILTER (WHERE {is_logged_in})"
            ),
        )
    )


def _merge_partial_profiles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_pseudo_id").agg(
        *named_columns(
            first_us="min(first_us)", last_us="max(last_us)", login="max(login)"
        ),
        *named_columns(sessions="coalesce(sum(sessions), 0)"),
        *sum_columns("events", "engagement_ms", "cme_completions"),
    )


class ProfileStore:
    """A folder holding user ``profiles``, their underlying ``sessions`` and a log of ``batches``.

    Storing sessions deduplicates those that span batches without rereading old events. Each batch's
    shards are recorded before it starts, so an interrupted batch resumes with the same shards.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._batch_folder = f"{folder}/batches"
        session_schema = StructType.fromDDL(f"{_TOTALS}, session_id bigint")
        self._sessions = BatchLog(
            spark, f"{folder}/sessions", session_schema, sort_by=["session_id"]
        )
        self._profiles = LayeredTable(
            spark,
            f"{folder}/profiles",
            f"{_TOTALS}, sessions bigint",
            _merge_partial_profiles,
        )

    def apply(self, events: DataFrame, shards: Collection[str]) -> None:
        """Merge the given shards of the event log as one batch, skipping those already applied."""
        batches = self.batches()
        if batches and not self._profiles.has_merged(len(batches) - 1):
            self._merge(len(batches) - 1, events, batches[-1])
        if new_shards := sorted(set(shards).difference(*batches)):
            files.create_text(
                self._spark,
                f"{self._batch_folder}/{len(batches):08}",
                " ".join(new_shards),
            )
            self._merge(len(batches), events, new_shards)

    def batches(self) -> list[list[str]]:
        """Return the shards of each recorded batch, oldest batch first."""
        return [
            files.read_text(self._spark, f"{self._batch_folder}/{name}").split()
            for name in files.list_names(self._spark, self._batch_folder)
        ]

    def read(self) -> DataFrame:
        return self._profiles.read().selectExpr(
            "user_pseudo_id",
            "first_us",
            "last_us",
            "events",
            "sessions",
            "engagement_ms",
            "cme_completions",
            "login.user_id AS latest_user_id",
        )

    def _merge(self, batch_id: int, events: DataFrame, shards: list[str]) -> None:
        self._sessions.append(
            batch_id, _aggregate_sessions(events.filter(in_shards(shards)))
        )
        sessions = self._sessions.read()
        batch_sessions = sessions.filter(f"batch = {batch_id}")
        # Session IDs increase over time, so a range filter lets the scan skip most older sessions.
        min_id, max_id = batch_sessions.selectExpr(
            "min(session_id)", "max(session_id)"
        ).first()
        in_id_range = F.col("session_id").between(min_id, max_id)
        new_sessions = (
            batch_sessions.filter("session_id IS NOT NULL")
            .join(
                sessions.filter(f"batch < {batch_id}").filter(in_id_range),
                list(SESSION_KEYS),
                "left_anti",
            )
            .selectExpr("user_pseudo_id", "1L AS sessions")
        )
        changes = batch_sessions.unionByName(new_sessions, allowMissingColumns=True)
        self._profiles.upsert(batch_id, changes)


def merge_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed shards into the stored user profiles, one calendar month per batch.

    A profile has the user's first and last activity, lifetime totals and latest login. The current
    month is checked again at the end to pick up any shards that arrived during the run.
    """
    store = ProfileStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'profiles')}/user_profiles"
    )

    def read_monthly_batches() -> tuple[DataFrame, list[list[str]]]:
        events = read_events(spark, data_dir)
        shards = sorted(collect_distinct_values(events, "shard_date"))
        return events, [
            list(month_shards)
            for _, month_shards in groupby(shards, key=lambda shard: shard[:6])
        ]

    events, batches = read_monthly_batches()
    for shards in batches:
        store.apply(events, shards)
    events, latest_batches = read_monthly_batches()
    for shards in latest_batches[len(batches) - 1 :]:
        store.apply(events, shards)
    return store.read()
