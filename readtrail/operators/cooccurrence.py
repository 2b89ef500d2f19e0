"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest baskets.

A crawler's session can contain every page of the site. However, if a pair shares at least T
baskets, the smallest of them is not among the T - 1 largest of either item. So each item's largest
baskets are deferred, candidate pairs are generated from the rest, and the deferred baskets are only
probed for those candidates. This is prefix filtering from set-similarity joins, and it is lossless.

First, items in fewer than T baskets are dropped and identical baskets are merged into one weighted
basket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.sources.workspace import materialise

# Baskets with more items than this are either deferred or split into blocks across tasks.
BLOCK_SIZE = 64


def _deduplicate_baskets(memberships_df: DataFrame) -> DataFrame:
    """Return one ``basket`` per distinct multi-item set, with its ``size`` and count (``weight``).

    Sets are compared by an order-independent 128-bit hash, so their items are never collected.
    """
    signature_aggs = named_columns(
        size="count(*)", x="bit_xor(xxhash64(1, id))", y="bit_xor(xxhash64(2, id))"
    )
    return (
        memberships_df.groupBy("basket")
        .agg(*signature_aggs)
        .filter("size > 1")
        .groupBy("size", "x", "y")
        .agg(*named_columns(basket="min(basket)", weight="count(*)"))
        .drop("x", "y")
    )


def _select_largest_baskets(
    basket_items_df: DataFrame, max_per_item: int, block_size: int
) -> DataFrame:
    size_window = Window.partitionBy("id").orderBy(F.desc("size"), "basket")
    return (
        basket_items_df.filter(f"size > {block_size} AND weight <= {max_per_item}")
        .withColumn("place", F.row_number().over(size_window))
        .filter(f"place <= {max_per_item}")
        .withColumn("baskets_so_far", F.sum("weight").over(size_window))
        .filter(f"baskets_so_far <= {max_per_item}")
        .select("id", "basket", "weight")
    )


def _count_candidate_pairs(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets shared by each pair. Each join key covers at most two blocks of a basket."""
    num_blocks = f"ceil(size / {block_size})"
    item_block = f"pmod(xxhash64(id), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    left_df = basket_items_df.selectExpr(
        "*", "id AS a", f"{item_block} AS block_a", f"{all_blocks} AS block_b"
    )
    right_df = basket_items_df.selectExpr(
        "basket", "id AS b", f"{all_blocks} AS block_a", f"{item_block} AS block_b"
    )
    return (
        left_df.join(right_df.hint("merge"), ["basket", "block_a", "block_b"])
        .filter("a < b")
        .groupBy("a", "b")
        .agg(*named_columns(shared="sum(weight)"))
    )


def _add_large_basket_counts(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    large_baskets_df: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add shared deferred baskets to each candidate's count, keeping pairs that reach the minimum."""
    deferred_by_item_df = materialise(
        deferred_df.groupBy("id").agg(F.collect_list("basket"), F.sum("weight"))
    )
    probes_df = (
        candidates_df.join(
            deferred_by_item_df.toDF("a", "of_a", "aside_a"), "a", "left"
        )
        .join(deferred_by_item_df.toDF("b", "of_b", "aside_b"), "b", "left")
        .filter(f"shared + ifnull(aside_a, 0) + ifnull(aside_b, 0) >= {min_baskets}")
        .selectExpr(
            "*", "array_union(ifnull(of_a, array()), ifnull(of_b, array())) AS open"
        )
        .selectExpr("*", "explode_outer(open) AS basket")
        .selectExpr(
            "a", "b", "shared", "basket", "IF(array_contains(of_a, basket), b, a) AS id"
        )
    )
    return (
        probes_df.join(large_baskets_df, ["basket", "id"], "left")
        .groupBy("a", "b")
        .agg(*named_columns(baskets_both="max(shared) + coalesce(sum(weight), 0)"))
        .filter(f"baskets_both >= {min_baskets}")
    )


def frequent_pairs(
    memberships_df: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all item pairs that co-occur in at least ``min_baskets`` baskets.

    The input must be materialised and distinct, with columns ``basket`` and ``item``. The result
    has ``item_a`` < ``item_b`` and the counts ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    """
    # Encode items as numeric IDs. Materialise them immediately so task retries cannot change them.
    items_df = materialise(
        memberships_df.groupBy("item")
        .agg(*named_columns(baskets="count(*)"))
        .filter(f"baskets >= {min_baskets}")
        .withColumn("id", F.monotonically_increasing_id())
    )
    frequent_df = memberships_df.join(items_df, "item").select("basket", "id")
    basket_items_df = materialise(
        frequent_df.join(materialise(_deduplicate_baskets(frequent_df)), "basket")
    )
    deferred_df = materialise(
        _select_largest_baskets(basket_items_df, min_baskets - 1, block_size)
    )
    candidates_df = _count_candidate_pairs(
        basket_items_df.join(deferred_df, ["id", "basket"], "left_anti"), block_size
    )
    pairs_df = _add_large_basket_counts(
        candidates_df,
        deferred_df,
        basket_items_df.filter(f"size > {block_size}"),
        min_baskets,
    )

    item_lookup_df = items_df.selectExpr("id", "struct(item, baskets)")
    return (
        pairs_df.join(item_lookup_df.toDF("a", "one"), "a")
        .join(item_lookup_df.toDF("b", "other"), "b")
        .selectExpr(
            "baskets_both", "least(one, other) AS low", "greatest(one, other) AS high"
        )
        .selectExpr(
            "low.item AS item_a",
            "high.item AS item_b",
            "baskets_both",
            "low.baskets AS baskets_a",
            "high.baskets AS baskets_b",
        )
    )
