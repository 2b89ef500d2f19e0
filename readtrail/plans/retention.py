"""ID retention policy: nullify the IDs of inactive users while keeping their events."""

from collections.abc import Mapping
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET, with_bucket
from readtrail.plans.landing import LandingZone, resolve_landing_folder
from readtrail.sources import files
from readtrail.sources.shards import EventStore
from readtrail.sources.stored import StoredTable, collect_distinct_values
from readtrail.sources.tables import ShardRange, read_events
from readtrail.sources.workspace import materialise, release

RETENTION_DAYS = 60

# Target number of events per bucket. Each task rewrites one bucket of a single shard.
EVENTS_PER_LANE = 250_000

# Adjacent rows are bucketed in blocks of this size so that they still compress well.
_ROWS_PER_BLOCK = 1024

_ID_COLUMNS = ("user_pseudo_id", "user_id")


def _find_expired_ids(events: DataFrame, column: str, cutoff_shard: str) -> DataFrame:
    """Return the IDs in ``column`` last seen before ``cutoff_shard``, with their ``shards``."""
    return (
        events.select(column, "shard_date")
        .dropna()
        .distinct()
        .groupBy(column)
        .agg(*named_columns(shards="collect_set(shard_date)"))
        .filter(F.array_max("shards") < cutoff_shard)
    )


def _bucket_by_shard(events: DataFrame) -> tuple[DataFrame, int]:
    """Split each shard into buckets of bounded size; return the events and the bucket count.

    Buckets are derived from a row's position in its file, so hot IDs and duplicates cause no skew.
    """
    bucket_ranges, total_buckets = [], 0
    for shard, row_count in sorted(events.groupBy("shard_date").count().collect()):
        num_buckets = ceil(row_count / EVENTS_PER_LANE)
        bucket_ranges.append((shard, total_buckets, num_buckets))
        total_buckets += num_buckets
    ranges_df = events.sparkSession.createDataFrame(
        bucket_ranges, "shard_date string, _first int, _lanes int"
    )
    block_hash = f"xxhash64(_metadata.file_name, _metadata.row_index DIV {_ROWS_PER_BLOCK}) AS _run"
    joined = events.selectExpr("*", block_hash).join(
        F.broadcast(ranges_df), "shard_date"
    )
    bucketed = with_bucket(joined, "int(_first + pmod(_run, _lanes))")
    return bucketed.select(*events.columns, BUCKET), total_buckets


def _nullify_expired_ids(
    events: DataFrame, expired_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Set each column's ``expired_ids`` to null in stored events, with a single shard per task.

    Full event rows are shuffled only once, by bucket. Each ID is replicated to the buckets that
    contain it.
    """
    bucketed, num_buckets = _bucket_by_shard(events)
    # Spark does not treat a single partition as partitioned by bucket and would shuffle per join.
    num_partitions = max(num_buckets, 2)
    cleared = bucketed.repartitionById(num_partitions, BUCKET)
    for column, ids in expired_ids.items():
        ids_by_bucket = (
            bucketed.select(BUCKET, column)
            .dropna()
            .distinct()
            .join(ids.select(column), column)
        )
        expiry_flags = ids_by_bucket.selectExpr(
            "*", "true AS is_expired"
        ).repartitionById(num_partitions, BUCKET)
        flagged = cleared.join(
            expiry_flags.hint("shuffle_hash"), [BUCKET, column], "left"
        )
        cleared = flagged.withColumn(column, F.expr(f"IF(is_expired, NULL, {column})"))
        cleared = cleared.select(*bucketed.columns)
    return cleared.drop(BUCKET)


def _stage_cleared_shards(
    store: EventStore, staging: StoredTable, retention_days: int
) -> None:
    period = ShardRange.ending(date.fromisoformat(store.shards()[-1]), retention_days)
    expired_ids = {
        column: materialise(_find_expired_ids(store.read(), column, period.first))
        for column in _ID_COLUMNS
    }
    shard_dfs = (
        ids.selectExpr("explode(shards) AS shard") for ids in expired_ids.values()
    )
    affected_shards = collect_distinct_values(DataFrame.union(*shard_dfs), "shard")
    events = store.table.read(affected_shards)
    staging.overwrite(
        _nullify_expired_ids(events, expired_ids) if affected_shards else events
    )
    release(*expired_ids.values())


def expire_ids(store: EventStore, retention_days: int = RETENTION_DAYS) -> None:
    """Nullify every cookie and login ID not seen in the store's last ``retention_days`` days.

    Only shards with expired IDs are rewritten. They are first written to a staging table next to
    the store, so the next run can resume one that was interrupted while replacing them.
    """
    spark = store.table.spark
    log_dir = f"{store.table.path}.expiries"
    staging = StoredTable(spark, f"{log_dir}/rows", store.table.schema)
    run_id = len(files.list_names(spark, f"{log_dir}/done"))
    was_interrupted = files.exists(spark, f"{log_dir}/staged/{run_id}")
    if not was_interrupted:
        if not store.shards():
            return
        _stage_cleared_shards(store, staging, retention_days)
        files.mark(spark, f"{log_dir}/staged/{run_id}")
    store.land(staging.read())
    files.mark(spark, f"{log_dir}/done/{run_id}")
    # Truncate the staging table, since it contains IDs that may expire later.
    staging.overwrite(store.table.read([]))
    if was_interrupted:
        expire_ids(store, retention_days)


def expire_inactive_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest the export, nullify IDs not seen in the retention period, and summarise each shard.

    Cookie and login IDs expire independently. The ``cleared_`` columns count the stored events
    whose ID is present in the export but now null.
    """
    zone = LandingZone(spark, resolve_landing_folder(spark, data_dir, output_dir))
    zone.catch_up(data_dir, ["web_events"])
    expire_ids(zone.store, retention_days)

    before = read_events(spark, data_dir).groupBy("shard_date")
    before = before.agg(
        *named_columns(had_cookie="count(user_pseudo_id)", had_login="count(user_id)")
    )
    retained_counts = named_columns(
        has_cookie="count(user_pseudo_id)", has_login="count(user_id)"
    )
    after = zone.store.read().groupBy("shard_date")
    after = after.agg(
        *measure_columns("events", "users"),
        *named_columns(logins="count(DISTINCT user_id)"),
        *retained_counts,
    )
    return after.join(before, "shard_date", "left").selectExpr(
        "shard_date",
        "events",
        "users",
        "logins",
        "coalesce(had_cookie - has_cookie, 0) AS cleared_cookie_events",
        "coalesce(had_login - has_login, 0) AS cleared_login_events",
    )
