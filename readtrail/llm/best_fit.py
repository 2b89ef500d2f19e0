"""Best-fit bin packing in bulk-synchronous steps.

Each step range-sorts the unassigned pieces together with the gaps (remaining capacity) of the open
sequences, by descending size. Each piece is assigned to the nearest preceding free gap, which is
the tightest fit; conflicts go to the higher-ranked piece. This is equivalent to bracket matching,
with gaps as opening brackets and pieces as closing brackets. A prefix sum therefore gives each
row's nesting level, and matching rows are adjacent within a level. Each gap is then reduced by the
size of its assigned pieces, and the step repeats.

Rows are never collected to the driver. The prefix sum uses one count per size and partition, and
each level has at most two rows per size, regardless of how many pieces share that size.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.sources.workspace import eager_shuffle_cleanup, materialise, release

# monotonically_increasing_id() stores the partition ID in the upper bits of the position.
_PARTITION_ID_SQL = "shiftright(position, 33)"


@dataclass(frozen=True)
class _PackingStep:
    """Cross-partition state needed to execute one packing step."""

    runs: pa.Table
    new_sequences: int
    slots_when_empty: int
    lowest_level: int
    smallest_piece: int


def _plan_packing_step(sorted_df: DataFrame, capacity: int) -> _PackingStep | None:
    """Plan a step from a prefix sum over runs of equal-size rows. Return None if no pieces remain.

    A gap has one slot for each time the largest piece fits into it. The number of new sequences is
    a lower bound, by total size or by count, on what the pieces over half that size require.
    Smaller pieces are deferred to fill the remaining gaps, as in best-fit decreasing.
    """
    runs = (
        sorted_df.groupBy(
            "size", "is_piece", *named_columns(partition=_PARTITION_ID_SQL)
        )
        .agg(*named_columns(first="min(position)", count="count(*)"))
        .coalesce(1)
        .toArrow()
        .sort_by("first")
    )
    size, is_piece, count = (
        runs[name].to_numpy() for name in ("size", "is_piece", "count")
    )
    if not is_piece.any():
        return None
    max_size = size[is_piece].max()
    min_size = size[is_piece].min()
    if not 1 <= min_size <= max_size <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = np.where(is_piece, -1, np.maximum(size // max_size, 1))
    slots_when_empty = capacity // max_size
    free_slots = np.cumsum(slots * count)
    free_capacity = np.cumsum(np.sign(slots) * size * count)
    new_sequences = -min(
        free_slots[size * (slots_when_empty + 1) > capacity].min() // slots_when_empty,
        free_capacity[size * 2 > max_size].min() // capacity,
        0,
    )
    depth_after = new_sequences * slots_when_empty + free_slots
    runs = runs.append_column("slots", pa.array(slots))
    runs = runs.append_column("depth", pa.array(depth_after - slots * count))
    step_stats = (
        new_sequences,
        slots_when_empty,
        depth_after[is_piece].min() + 1,
        min_size,
    )
    return _PackingStep(runs, *map(int, step_stats))


def _assign_pieces_to_gaps(
    sorted_df: DataFrame, new_gaps: DataFrame, step: _PackingStep
) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its assigned gap, or null if unassigned."""
    runs = F.broadcast(sorted_df.sparkSession.createDataFrame(step.runs))
    depth_df = (
        sorted_df.withColumn("partition", F.expr(_PARTITION_ID_SQL))
        .join(runs, ["size", "is_piece", "partition"])
        .selectExpr(
            *sorted_df.columns, "slots", "depth + (position - first) * slots AS depth"
        )
        .unionByName(new_gaps, allowMissingColumns=True)
    )
    min_level = f"greatest(depth + 1, {step.lowest_level})"
    max_level = "depth + slots"
    levels = f"IF(is_piece, array(depth), sequence({min_level}, {max_level}))"
    gap_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy("position")
    )
    return (
        depth_df.filter(f"is_piece OR {min_level} <= {max_level}")
        .withColumn("level", F.expr(f"explode({levels})"))
        .withColumn("sequence_id", gap_sequence_id)
        .filter("is_piece")
        .select("size", "is_piece", "sequence_id", "piece")
    )


def _compute_remaining_gaps(
    gaps: DataFrame, assigned_df: DataFrame, min_piece_size: int
) -> DataFrame:
    return (
        gaps.union(assigned_df.selectExpr("sequence_id", "-size"))
        .groupBy("sequence_id")
        .agg(*named_columns(size="sum(size)", is_piece="false"))
        .filter(f"size >= {min_piece_size}")
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows into sequences, adding ``sequence_id`` and ``offset`` columns.

    Each ``length`` must be between 1 and ``capacity``. Within a sequence, pieces are contiguous
    from offset 0, longest first. All input columns are shuffled in every step and used as
    tie-breakers, so keep the input narrow. Duplicate rows are packed separately, and the result is
    independent of partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pending_df = pieces.drop("sequence_id", "offset").select(
        *named_columns(
            size="bigint(length)", is_piece="true", sequence_id="bigint(NULL)"
        ),
        F.struct("*").alias("piece"),
    )
    assigned_dfs = [pending_df.limit(0)]
    num_sequences = 0
    sorted_df = pending_df
    with eager_shuffle_cleanup(spark):
        while True:
            previous_df = sorted_df
            by_size_df = pending_df.orderBy(
                F.desc("size"), "is_piece", "sequence_id", "piece"
            )
            sorted_df = materialise(
                by_size_df.withColumn("position", F.monotonically_increasing_id())
            )
            release(previous_df)
            if not (step := _plan_packing_step(sorted_df, capacity)):
                break
            new_gaps = spark.range(step.new_sequences).select(
                *named_columns(
                    sequence_id=f"id + {num_sequences}",
                    size=f"{capacity}L",
                    is_piece="false",
                ),
                *named_columns(position="-1L", slots=f"{step.slots_when_empty}L"),
                *named_columns(depth=f"id * {step.slots_when_empty}"),
            )
            num_sequences += step.new_sequences
            matched_df = materialise(_assign_pieces_to_gaps(sorted_df, new_gaps, step))
            assigned_dfs.append(matched_df.filter("sequence_id IS NOT NULL"))
            if step.lowest_level > 0:
                break
            gaps = sorted_df.filter("NOT is_piece").select("sequence_id", "size")
            gaps = gaps.union(new_gaps.select("sequence_id", "size"))
            pending_df = matched_df.filter("sequence_id IS NULL").unionByName(
                _compute_remaining_gaps(gaps, assigned_dfs[-1], step.smallest_piece),
                allowMissingColumns=True,
            )
    release(sorted_df)
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "piece")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (F.sum("size").over(cumulative_window) - F.col("size")).alias("offset")
    packed_df = reduce(DataFrame.union, assigned_dfs).select(
        "piece", "sequence_id", offset
    )
    return packed_df.select("piece.*", "sequence_id", "offset")
