"""Test generic operators against brute force, using rows that span bucket boundaries."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random
from statistics import median

import pytest

from readtrail.operators.cooccurrence import frequent_pairs
from readtrail.operators.days import fill_missing_dates
from readtrail.operators.lanes import (
    hash_bucket,
    with_group_totals,
    with_running_totals,
)
from readtrail.operators.lookup import join_lookup
from readtrail.operators.median import exact_median
from readtrail.operators.skew import salted_join
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

TICK = 1000


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with partition coalescing disabled, so small inputs span many buckets."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_timeline(values: tuple, size: int = 600) -> list[tuple]:
    """Return sorted, distinct (key, timestamp, value) rows, about a third of them with key 0."""
    rng = Random(7)
    rows = {
        (
            rng.choice((0, rng.randrange(60), rng.randrange(60))),
            rng.randrange(-20, 30) * TICK + rng.choice((-1, 0, 0, 1)),
            rng.choice(values),
        )
        for _ in range(size)
    }
    return sorted(rows, key=lambda row: (*row[:2], row[2] or 0))


def timed(spark, rows, value_col: str = "value"):
    return make_df(spark, rows, f"key long, event_timestamp long, {value_col} long")


def test_group_totals_treat_null_as_a_key(spark):
    rows = [
        (key, value)
        for key in ("a", "", None)
        for value in range(len(str(key)) * 9 + 1)
    ]
    totals_df = with_group_totals(
        make_df(spark, rows, "key string, value long"),
        ["key"],
        hash_bucket("value"),
        size=("sum", "1"),
        top=("max", "value"),
    )
    sizes = Counter(key for key, _ in rows)
    assert_same_rows(
        totals_df, [(key, value, sizes[key], sizes[key] - 1) for key, value in rows]
    )


def test_running_totals_span_buckets_in_both_directions(spark):
    rows = make_skewed_timeline(tuple(range(50)))
    totals_df = with_running_totals(
        timed(spark, rows),
        ["key"],
        ["event_timestamp", "value"],
        so_far={"total": ("sum", "value")},
        from_here={"least": ("min", "value")},
    )
    expected = [
        (
            *row,
            sum(value for key, _, value in rows[: i + 1] if key == row[0]),
            min(value for key, _, value in rows[i:] if key == row[0]),
        )
        for i, row in enumerate(rows)
    ]
    assert_same_rows(totals_df, expected)


def test_median_is_exact(spark):
    rng = Random(3)
    groups = {
        size: [rng.choice((0, 7, rng.randrange(10**12))) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 400)
    }
    groups[500] = [10**9 + rng.randrange(10**8) for _ in range(500)]
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        make_df(spark, rows, "key long, value long"), ["key"], "value"
    )
    assert dict(medians_df.collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_missing_dates_are_filled_for_every_key(spark):
    rows = [("a", date(2020, 2, 28), 1), ("b", date(2020, 3, 1), 2)]
    days = (date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1))
    filled_df = fill_missing_dates(
        make_df(spark, rows, "key string, date date, n long"), ["key"]
    )
    expected = [*zip("aaa", days, (1, None, None)), *zip("bbb", days, (None, None, 2))]
    assert_same_rows(filled_df, expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(spark, capsys, limit, join):
    rows = [(key, n) for n in range(50) for key in ("busy", "unknown", None)]
    lookup_df = make_df(
        spark, [("busy", "x"), ("unused", "y")], "key string, label string"
    )
    joined_df = join_lookup(
        make_df(spark, rows, "key string, n long"), lookup_df, ["key"], "left", limit
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(
        joined_df, [(key, n, "x" if key == "busy" else None) for key, n in rows]
    )


@pytest.mark.parametrize("least", [1, 3, 5])
def test_frequent_pairs_are_exact_with_many_large_baskets(spark, least):
    rng = Random(5)
    sizes = [1] * 5 + [2, 3, 4] * 25 + [12, 12, 20, 30, 30, 60]
    baskets = [sorted(map(str, rng.sample(range(60), size))) for size in sizes]
    baskets += [baskets[-1], baskets[-3], baskets[-4], baskets[-4], *baskets[:20]]
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= least
    ]
    pairs_df = frequent_pairs(
        make_df(spark, rows, "basket string, item string"), least, block_size=4
    )
    assert_same_rows(pairs_df, expected)


def test_frequent_pairs_avoid_pair_explosion_on_crawler_baskets(spark):
    num_items = 100_000
    basket_items_df = spark.range(num_items).selectExpr(
        "explode(array('crawler', 'second crawler', string(id DIV 2))) AS basket",
        "id AS item",
    )
    assert frequent_pairs(basket_items_df, 3).count() == num_items // 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [*[1] * 900, *[2] * 200, *[None] * 300, *range(3, 50)]
    skewed_df = make_df(spark, zip(keys, range(len(keys))), "key long, value long")
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key long, label string"
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", "value", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions_in_one_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(4000).selectExpr(
        "int(IF(id < 3200, -1, id)) AS key", "id AS value"
    )
    lookup_df = session.range(-1, 0).toDF("key")
    joined_df = salted_join(skewed_df, lookup_df, "key", "value", hashed=True)

    joined_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 1600
