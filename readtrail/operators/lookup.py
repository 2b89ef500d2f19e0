"""Lookup joins between the event log and the site's catalogues and rule tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.operators.lanes import BUCKET, with_bucket

# Maximum on-disk size of a lookup table that is broadcast.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# Larger tables are replicated this many times, to spread a hot key's rows over as many tasks.
TABLE_REPLICATION_FACTOR = 64


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: the total file size, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table with an ``inner`` or ``left`` join.

    The lookup table is expected to be small and is broadcast if it fits within
    ``broadcast_limit``. Otherwise a salted sort-merge join is used.
    """
    if estimate_size_in_bytes(lookup_df) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = with_bucket(
        df, f"pmod(xxhash64({', '.join(df.columns)}), {TABLE_REPLICATION_FACTOR})"
    )
    replicated_df = with_bucket(
        lookup_df, f"explode(sequence(0L, {TABLE_REPLICATION_FACTOR - 1}L))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, BUCKET], how).drop(
        BUCKET
    )
