"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import with_running_totals


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-negative column per key.

    For an even row count, this is the mean of the two middle values. Spark's built-in ``median``
    holds all of a group's values in the memory of one task. This uses cumulative counts instead,
    to find the values with at least half of the rows at or below them and half at or above.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named_columns(tally="count(*)"))
    )
    cumulative_counts = with_running_totals(
        value_counts,
        keys,
        order=[value_col],
        so_far={"at_most": ("sum", "tally")},
        from_here={"at_least": ("sum", "tally")},
    )
    return (
        cumulative_counts.filter(
            "2 * least(at_most, at_least) >= at_most + at_least - tally"
        )
        .groupBy(*keys)
        .agg(*named_columns(median=f"min({value_col}) / 2 + max({value_col}) / 2"))
    )
