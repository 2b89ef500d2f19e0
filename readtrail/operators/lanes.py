"""Skew-resistant window aggregates over groups of any size.

A window partitioned by a key sends all of the key's rows to one task. These helpers split each
group into range or hash buckets, aggregate within each bucket, and then combine one partial
aggregate row per bucket. Inputs are read twice, so pass shuffled or materialised DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.sources.workspace import materialise

BUCKET = "_lane"

NUM_HASH_BUCKETS = 4096

# A decomposable aggregate function ("sum", "min" or "max") and the SQL expression it aggregates.
Total = tuple[str, str]

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def time_bucket(timestamp_expr: str, width_us: int) -> str:
    """Return SQL for a timestamp's bucket. Bucket IDs never decrease as time increases."""
    return f"({timestamp_expr} - pmod({timestamp_expr}, {width_us})) DIV {width_us}"


def hash_bucket(*columns: str) -> str:
    """Return SQL for a hash bucket of columns that vary within a group. Stable across retries."""
    return f"pmod(xxhash64({', '.join(columns)}), {NUM_HASH_BUCKETS})"


def with_bucket(df: DataFrame, bucket_expr: str) -> DataFrame:
    return df.selectExpr("*", f"{bucket_expr} AS {BUCKET}")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range_buckets(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows by ``order`` into buckets of roughly equal size, one per task.

    Boundaries are sampled from the data, so dense ranges are split evenly too. Only rows that tie
    on every sort expression are guaranteed to stay together. Materialise the result if a plan
    reads it twice.
    """
    bucketed_df = df.repartitionByRange(*map(F.expr, order)).withColumn(
        BUCKET, F.spark_partition_id()
    )
    return bucketed_df.repartitionById(get_shuffle_partitions(df), BUCKET)


def _aggregate_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], totals: Mapping[str, Total]
) -> DataFrame:
    agg_exprs = {
        name: f"{function}({value})" for name, (function, value) in totals.items()
    }
    return bucketed_df.groupBy(*keys, BUCKET).agg(*named_columns(**agg_exprs))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], bucket_expr: str, **totals: Total
) -> DataFrame:
    """Add aggregates over each row's group, as defined by ``keys``. Null keys form groups too."""
    bucketed_df = with_bucket(df, bucket_expr)
    bucket_keys = [*keys, BUCKET]
    group_window = Window.partitionBy(*keys)
    group_totals = _aggregate_buckets(bucketed_df, keys, totals).select(
        *named_columns(**{f"_of_{column}": column for column in bucket_keys}),
        *named_columns(
            **{
                name: F.expr(f"{totals[name][0]}({name})").over(group_window)
                for name in totals
            }
        ),
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _of_{column}" for column in bucket_keys)
    )
    return bucketed_df.join(group_totals, join_condition).select(*df.columns, *totals)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    so_far: Mapping[str, Total],
    from_here: Mapping[str, Total],
) -> DataFrame:
    """Add forward (``so_far``) and reverse (``from_here``) running aggregates within each group.

    Both include the current row. Keys must not be null, and ``order`` must be unique in a group.
    """
    totals = {**so_far, **from_here}

    def running_total(
        name: str,
        value: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame_end: int,
    ):
        # Spark recomputes a frame that ends at "unbounded following" for every row; reversing the
        # sort order gives the same totals in linear time.
        direction = F.asc if name in so_far else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.expr(f"{totals[name][0]}({value})").over(frame)

    bucket_keys = [*keys, BUCKET]
    local_totals = materialise(
        with_range_buckets(df, *keys, *order).withColumns(
            {
                name: running_total(name, value, bucket_keys, order, 0)
                for name, (_, value) in totals.items()
            }
        )
    )
    bucket_offsets = _aggregate_buckets(local_totals, keys, totals).select(
        *bucket_keys,
        *(
            running_total(name, name, keys, [BUCKET], -1).alias(f"_other_{name}")
            for name in totals
        ),
    )
    merge_exprs = {
        name: _MERGE_TEMPLATES[totals[name][0]].format(name, f"_other_{name}")
        for name in totals
    }
    return local_totals.join(bucket_offsets, bucket_keys).select(
        *df.columns, *named_columns(**merge_exprs)
    )
