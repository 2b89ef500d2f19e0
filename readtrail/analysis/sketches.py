"""Approximate metrics from mergeable sketches, which avoid shuffling users, sessions or URLs."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from readtrail.analysis.taxonomy import with_taxonomy_category
from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.functions.labels import content_category
from readtrail.sources.journal import Journal
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import (
    REPORTING_DAY,
    ShardRange,
    in_shards,
    read_events,
    read_taxonomy,
    get_shard_versions,
)
from readtrail.sources.workspace import materialise, resolve_output_folder
from readtrail.vocabulary import PAGE_VIEW, SESSION_KEYS

# Base-2 logarithms of sketch sizes. The standard errors are 0.8% and 0.4% respectively.
HLL_PRECISION = 14
THETA_PRECISION = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_REACH_SCHEMA = """
    content_category string, page_views bigint, users binary, sessions binary, shard_date string
"""


def summarise_reach(events: DataFrame) -> DataFrame:
    """Aggregate views and user and session sketches per shard and category (at most 17 kB a row)."""
    return (
        flatten(
            only(events, PAGE_VIEW), "shard_date", *SESSION_KEYS, having=["page_path"]
        )
        .groupBy("shard_date", content_category().alias("content_category"))
        .agg(
            *named_columns(
                page_views="count(*)",
                users=user_sketch_sql(),
                sessions=f"hll_sketch_agg(session_id, {HLL_PRECISION})",
            )
        )
    )


def user_sketch_sql() -> str:
    """Return SQL for an HLL sketch of distinct users. The suffix ensures an empty id is counted."""
    return f"hll_sketch_agg(user_pseudo_id || '.', {HLL_PRECISION})"


def merge_reach_by_range(
    summaries: DataFrame, as_of: date, range_days: Sequence[int]
) -> DataFrame:
    """Merge the output of ``summarise_reach`` over each trailing window in ``range_days``."""
    range_starts_sql = ", ".join(
        f"{days}L, '{ShardRange.ending(as_of, days).first}'" for days in set(range_days)
    )
    return (
        ShardRange.ending(as_of, max(range_days))
        .select(summaries)
        .selectExpr(
            "*", f"explode(map({range_starts_sql})) AS (range_days, first_shard)"
        )
        .filter("shard_date >= first_shard")
        .groupBy("range_days", "content_category")
        .agg(
            *named_columns(
                page_views="sum(page_views)",
                users="hll_sketch_estimate(hll_union_agg(users))",
                sessions="hll_sketch_estimate(hll_union_agg(sessions))",
            )
        )
    )


def approx_reach_by_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    range_days: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Estimate distinct users and sessions per category and date range from stored daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged, so changing the date
    range does not rescan the events. Sketches are stored as ``daily_reach`` under ``output_dir``
    and updated incrementally: later runs process only new or changed shards.
    """
    folder = resolve_output_folder(spark, output_dir, "reach")
    table = StoredTable(spark, f"{folder}/daily_reach", _REACH_SCHEMA, ["shard_date"])

    def update_sketches(shards: list[str]) -> None:
        events = read_events(spark, data_dir, ShardRange(shards[0], shards[-1]))
        summaries = materialise(summarise_reach(events.filter(in_shards(shards))))
        table.replace_partitions(summaries, covering=shards)

    journal = Journal(spark, f"{folder}/journal")
    journal.run(
        "sketch_reach",
        get_shard_versions(spark, data_dir, "web_events"),
        update_sketches,
    )
    return merge_reach_by_range(table.read(), as_of, range_days)


def approx_engagement_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of visit engagement time per device, showing the spread a mean hides."""
    events = read_events(spark, data_dir)
    visits = (
        flatten(events, "device_category", "engagement_time_msec", having=SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(
            *named_columns(device_category="min(device_category)"),
            *measure_columns("engagement_ms"),
        )
        .filter("engagement_ms IS NOT NULL")
    )
    percentiles_sql = ", ".join(f"{percentile}L" for percentile in percentiles)
    fractions_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles_sql = (
        f"percentile_approx(engagement_ms, array({fractions_sql}), {QUANTILE_ACCURACY})"
    )
    return (
        visits.groupBy("device_category")
        .agg(
            *named_columns(
                visits="count(*)",
                by_rank=f"map_from_arrays(array({percentiles_sql}), {quantiles_sql})",
            )
        )
        .selectExpr("*", "explode(by_rank) AS (percentile, engagement_ms)")
        .select("device_category", "percentile", "visits", "engagement_ms")
    )


def approx_frequent_urls(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the full URLs, query string included, with at least ``min_share`` of all page views.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the views. It is
    sized here to keep the error below a quarter of ``min_share``, so there are no false negatives,
    and no URL with less than half that share is reported.
    """
    share_threshold = 0.75 * min_share
    top_k_sql = (
        f"approx_top_k(page_location, {ceil(2 / min_share)}, {ceil(20 / min_share)})"
    )
    return (
        flatten(only(read_events(spark, data_dir), PAGE_VIEW), having=["page_location"])
        .agg(*named_columns(leaders=top_k_sql, total_views="count(*)"))
        .selectExpr(
            "inline(leaders) AS (page_location, estimated_views)", "total_views"
        )
        .filter(f"estimated_views >= {share_threshold}D * total_views")
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap for each pair of taxonomy categories using theta sketches."""
    views = only(read_events(spark, data_dir), PAGE_VIEW)
    categorised_views = with_taxonomy_category(
        flatten(views, having=["user_pseudo_id", "page_path"]),
        read_taxonomy(spark, data_dir),
    )
    # One row per category, so the row count is bounded by the taxonomy, not by traffic volume.
    audiences = materialise(
        categorised_views.groupBy("content_category")
        .agg(
            *named_columns(
                sketch=f"theta_sketch_agg(xxhash64(user_pseudo_id), {THETA_PRECISION})"
            )
        )
        .selectExpr(
            "row_number() OVER (ORDER BY content_category) AS place",
            "struct(content_category AS name, sketch, theta_sketch_estimate(sketch) AS users) AS a",
        )
    )
    right_audiences = audiences.filter("place > 1").selectExpr(
        "explode(sequence(1, place - 1)) AS place", "a AS b"
    )
    overlap_sql = "theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))"
    return audiences.join(right_audiences, "place").selectExpr(
        "a.name AS category_a",
        "b.name AS category_b",
        "a.users AS users_a",
        "b.users AS users_b",
        f"least({overlap_sql}, a.users, b.users) AS users_both",
    )
