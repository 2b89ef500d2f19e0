"""Salted joins for data with heavily skewed join keys."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.operators.lanes import BUCKET, get_shuffle_partitions, with_bucket

# A hot key gets one salt bucket per this many rows, capped at the number of shuffle partitions.
ROWS_PER_SALT_BUCKET = 64


def _salt_count_expr(sizes: DataFrame, key_expr: str, num_partitions: int) -> str:
    """Return SQL for the number of salt buckets of ``key_expr``: one, unless it is a hot key.

    Keys are identified by hash. A collision with a hot key only causes unnecessary salting.
    """
    hash_expr = f"xxhash64({key_expr})"
    hot_keys = (
        sizes.filter(f"count > {ROWS_PER_SALT_BUCKET} AND {key_expr} IS NOT NULL")
        .selectExpr(f"{hash_expr} AS code", "count")
        .orderBy(F.desc("count"), "code")
        .take(num_partitions)
    )
    salt_counts = {
        f"{key_hash}L": min(ceil(row_count / ROWS_PER_SALT_BUCKET), num_partitions)
        for key_hash, row_count in hot_keys
    }
    if not salt_counts:
        return "1L"
    map_entries = ", ".join(
        f"{key_hash}, {salt_count}L" for key_hash, salt_count in salt_counts.items()
    )
    # Map lookups in Spark are linear scans, so rule out non-hot keys with a set lookup first.
    return f"IF({hash_expr} IN ({', '.join(salt_counts)}), map({map_entries})[{hash_expr}], 1L)"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per ``key``, salting the hot keys.

    Supports inner, left, semi and anti joins. A hot key's rows are salted by a hash of the SQL
    expressions in ``spread_by``, and its lookup rows are replicated to each salt bucket. At most as
    many keys are salted as there are shuffle partitions, so any other key holds no more than one
    task's fair share of rows. Hot keys are collected eagerly, so ``df`` goes through only one join.
    Rows with a null key match nothing and are spread over all buckets.

    ``sizes`` holds each key with its row ``count``. Without it, ``df`` is read twice. Set ``hashed``
    when ``lookup_df`` is much smaller than ``df`` to use a shuffle hash join and avoid the sort.
    """
    num_partitions = get_shuffle_partitions(df)
    # Equal keys only have equal hashes if they have the same type.
    ((_, key_type),) = df.select(key).union(lookup_df.select(key)).dtypes
    sizes = df.groupBy(key).count() if sizes is None else sizes
    salt_count = F.expr(
        _salt_count_expr(sizes, f"CAST({key} AS {key_type})", num_partitions)
    )
    salt_expr = f"pmod(xxhash64({spread_by}), nvl2({key}, _lanes, {num_partitions}))"
    salted_df = with_bucket(df.withColumn("_lanes", salt_count), salt_expr)
    replicated_df = with_bucket(
        lookup_df.withColumn("_lanes", salt_count), "explode(sequence(0L, _lanes - 1))"
    )
    replicated_df = (
        replicated_df.drop("_lanes").hint("shuffle_hash")
        if hashed
        else replicated_df.drop("_lanes")
    )
    return salted_df.drop("_lanes").join(replicated_df, [key, BUCKET], how).drop(BUCKET)
