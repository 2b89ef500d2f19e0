"""Find candidate duplicate events and colocate them with a single shuffle by day."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.events.measures import MEASURES
from readtrail.functions.dates import HOUR_US
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET, get_shuffle_partitions, with_bucket
from readtrail.sources.schema import EVENT_SCHEMA, PAYLOAD_SCHEMA
from readtrail.sources.stored import needs_repartition
from readtrail.sources.workspace import materialise, release

# A (user, timestamp, name) key with more rows than this is hot, e.g. from a client stuck in a loop.
HOT_KEY_ROWS = 1000

# Each day gets one bucket per this many tasks. More buckets would mean more and smaller files.
_TASKS_PER_DAY_LANE = 4

# Upper bound on the average events per deduplication task, since each task holds full rows.
EVENTS_PER_TASK = 100_000

# Duplicates always share this fingerprint, and distinct events rarely collide.
_FINGERPRINT_COLUMNS = ("user_pseudo_id", "event_timestamp", "event_name")
_FINGERPRINT_SQL = f"xxhash64({', '.join(_FINGERPRINT_COLUMNS)})"

# Duplicates also share a user and hour. Events cluster in visits, so cardinality is far lower.
USER_HOUR_HASH = f"xxhash64(user_pseudo_id, event_timestamp DIV {HOUR_US})"

# Maximum number of 64-bit words in a bitmap filter, regardless of the size of the log.
SIEVE_WORDS = 2**20


def fingerprint_events(
    events: DataFrame, day_sql: str, **extra_columns: str
) -> DataFrame:
    """Materialise each event's fingerprint (``trace``), ``day``, input ``task`` and extra columns."""
    columns = named_columns(
        trace=_FINGERPRINT_SQL,
        day=day_sql,
        task="spark_partition_id()",
        **extra_columns,
    )
    return materialise(events.select(*columns))


def _bitmap_position_sql(hash_sql: str) -> tuple[str, str]:
    return (
        f"pmod(shiftright({hash_sql}, 6), {SIEVE_WORDS})",
        f"shiftleft(1L, int({hash_sql} & 63))",
    )


def _build_bitmap(df: DataFrame, hash_sql: str) -> DataFrame:
    word_index, bit_mask = _bitmap_position_sql(hash_sql)
    return df.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )


def _filter_by_bitmap(
    events: DataFrame, hash_sql: str, bitmap: DataFrame, how: str
) -> DataFrame:
    word_index, bit_mask = _bitmap_position_sql(hash_sql)
    is_set = F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return events.join(F.broadcast(bitmap), is_set, how)


def filter_to_user_hours(
    known: DataFrame, fingerprints: DataFrame, *columns: str
) -> DataFrame:
    """Materialise the ``known`` events that may share a ``user_hour`` with ``fingerprints``.

    No other known event can be a duplicate of those events, so the rest are dropped without a
    shuffle, however large the history. The result has ``columns`` plus those needed by
    ``DuplicateCandidateFilter``.
    """
    candidates = _filter_by_bitmap(
        known, USER_HOUR_HASH, _build_bitmap(fingerprints, "user_hour"), "left_semi"
    )
    return materialise(candidates.select(*_FINGERPRINT_COLUMNS, *columns))


class DuplicateCandidateFilter:
    """Separate unique events from candidate duplicates, so that only the candidates are shuffled.

    Each fingerprint that repeats across ``fingerprints`` and the ``known`` events sets one bit in a
    bitmap. An event whose bit is clear is guaranteed unique; the rest are candidates that need a
    full comparison. If the events must be repartitioned by day anyway, filtering saves nothing and
    every event is a candidate.
    """

    def __init__(self, fingerprints: DataFrame, known: DataFrame | None = None) -> None:
        self._words = None
        if needs_repartition(fingerprints):
            return
        fingerprints = fingerprints.select("trace")
        if known is not None:
            fingerprints = fingerprints.union(known.selectExpr(_FINGERPRINT_SQL))
        duplicate_fingerprints = (
            fingerprints.groupBy("trace").count().filter("count > 1")
        )
        self._words = materialise(_build_bitmap(duplicate_fingerprints, "trace"))

    def suspects(self, events: DataFrame) -> DataFrame:
        """Return the events that may have a duplicate."""
        return events if self._words is None else self._sifted(events, "left_semi")

    def split(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unique events, and the candidates in a form that is cheap to read repeatedly."""
        if self._words is None:
            return events.limit(0), events.select("*")
        return self._sifted(events, "left_anti"), materialise(self.suspects(events))

    def release(self) -> None:
        """Free the bitmap's storage. Call only after all returned DataFrames have been consumed."""
        if self._words is not None:
            release(self._words)

    def _sifted(self, events: DataFrame, how: str) -> DataFrame:
        return _filter_by_bitmap(events, _FINGERPRINT_SQL, self._words, how)


def day_bucket_sql(events: DataFrame, *key_columns: str, min_tasks: int = 1) -> str:
    """Return SQL for an event's bucket within its day, hashed on columns its duplicates share."""
    num_tasks = max(get_shuffle_partitions(events), min_tasks)
    num_buckets = max(num_tasks // _TASKS_PER_DAY_LANE, 1)
    return f"pmod(xxhash64({', '.join(key_columns)}), {num_buckets})"


def collapse_hot_duplicates(events: DataFrame) -> DataFrame:
    """Collapse hot-key duplicates into one row in their earliest shard, with a ``copies`` count.

    All other rows get ``copies`` = 1. Duplicates are shuffled to the same task, so a hot key would
    cause skew. A three-column scan finds the largest hot keys, at most one per shuffle partition;
    any remaining key is no larger than an average partition.
    """
    fingerprint = F.expr(_FINGERPRINT_SQL)
    hot_key_counts = (
        events.groupBy(fingerprint.alias("trace"))
        .count()
        .filter(f"count > {HOT_KEY_ROWS}")
    )
    hot_keys = hot_key_counts.orderBy(F.desc("count")).take(
        get_shuffle_partitions(events)
    )
    is_hot_key = fingerprint.isin([row.trace for row in hot_keys])
    collapsed = (
        events.filter(is_hot_key)
        .groupBy(*events.drop("shard_date").columns)
        .agg(*named_columns(shard_date=MEASURES["first_shard"], copies="count(*)"))
    )
    return (
        events.filter(~is_hot_key)
        .selectExpr("*", "1L AS copies")
        .unionByName(collapsed)
    )


def colocate_duplicates(events: DataFrame) -> DataFrame:
    """Return the events with ``copies``, repartitioned by ``event_date`` and hash bucket."""
    collapsed = collapse_hot_duplicates(events.select(*EVENT_SCHEMA.names))
    num_tasks = ceil(events.count() / EVENTS_PER_TASK)
    bucketed = with_bucket(
        collapsed, day_bucket_sql(events, *PAYLOAD_SCHEMA.names, min_tasks=num_tasks)
    )
    if num_tasks > get_shuffle_partitions(events):
        return bucketed.repartition(num_tasks, "event_date", BUCKET)
    # Omit the partition count so that AQE can coalesce small partitions.
    return bucketed.repartition("event_date", BUCKET)
