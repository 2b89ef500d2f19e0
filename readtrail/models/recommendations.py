"""Recommend catalogued pages that a user has not read yet.

Readers tend to stay within a few sections, so the next page is modelled as a mixture. A section is
drawn in proportion to the user's reads in it, with a small weight on the whole site, and a page is
then drawn from it in proportion to its reader count. A page's section (the ``shelf`` column) is its
parent folder name; on a site with flat paths this reduces to recommending by popularity.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import named_columns
from readtrail.operators.lookup import join_lookup
from readtrail.sources.tables import read_events, read_taxonomy
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import PAGE_VIEW

# Pages in this catalogue category, such as the home page, are never recommended.
NAVIGATION_CATEGORY = "Navigation"

# Users are repartitioned so that each task ranks at most roughly this many candidate pages.
CANDIDATES_PER_TASK = 1_000_000

# Pseudo-section containing every page; no folder can have this name. Its weight is given in reads.
_SITE_WIDE_SECTION = "'/'"
_SITE_WIDE_WEIGHT = 1
_EXPLODE_SECTIONS_SQL = f"explode(array({_SITE_WIDE_SECTION}, regexp_extract(page_path, '([^/]*)/[^/]*$'))) AS shelf"


def _rank_pages_by_section(reads_df: DataFrame) -> DataFrame:
    """Return each page's rank (``place``) and share of reads, within its section and site-wide.

    The catalogue size bounds the row count, so windows over a whole section are safe.
    """
    return (
        reads_df.groupBy("page_path")
        .agg(*named_columns(readers="count(*)"))
        .selectExpr("*", "readers / sum(readers) OVER () AS site_share")
        .selectExpr("*", _EXPLODE_SECTIONS_SQL)
        .selectExpr(
            "* EXCEPT (readers)",
            "readers / sum(readers) OVER (PARTITION BY shelf) AS shelf_share",
            "row_number() OVER (PARTITION BY shelf ORDER BY readers DESC, page_path) AS place",
        )
    )


def _estimate_ranking_partitions(reads_df: DataFrame, list_length: int) -> int:
    """Estimate the partition count for ranking. Spark sizes by compressed bytes and picks too few.

    Each read is one row, plus at most 1 + ``list_length`` candidates in each of its two sections.
    """
    max_candidates = reads_df.count() * (1 + 2 * (1 + list_length))
    default_parallelism = reads_df.sparkSession.sparkContext.defaultParallelism
    return max(ceil(max_candidates / CANDIDATES_PER_TASK), default_parallelism)


def recommend(reads_df: DataFrame, list_length: int) -> DataFrame:
    """Return each user's top unread pages, given materialised, distinct (user, page) pairs.

    Users are not scored against every page. If a user has read n pages in a section, its best
    unread pages are among the top n + ``list_length``, so all others can be pruned.
    """
    num_partitions = _estimate_ranking_partitions(reads_df, list_length)
    partitioned_df = reads_df.repartition(num_partitions, "user_pseudo_id")
    candidate_ranks_df = (
        partitioned_df.selectExpr("user_pseudo_id", _EXPLODE_SECTIONS_SQL)
        .groupBy("user_pseudo_id", "shelf")
        .agg(*named_columns(read="int(count(*))"))
        .selectExpr("*", f"explode(sequence(1, read + {list_length})) AS place")
    )
    score_sql = f"IF(shelf = {_SITE_WIDE_SECTION}, 0, read * shelf_share) + {_SITE_WIDE_WEIGHT} * site_share"
    candidates_df = join_lookup(
        candidate_ranks_df,
        materialise(_rank_pages_by_section(reads_df)),
        ["shelf", "place"],
        "inner",
    ).selectExpr("user_pseudo_id", "page_path", f"{score_sql} AS chance")
    rank_window = Window.partitionBy("user_pseudo_id").orderBy(
        F.desc("chance"), "page_path"
    )
    return (
        candidates_df.unionByName(partitioned_df, allowMissingColumns=True)
        .repartition(num_partitions, "user_pseudo_id")
        .groupBy("user_pseudo_id", "page_path")
        .agg(*named_columns(chance="max(chance)", already_read="any(chance IS NULL)"))
        .filter("NOT already_read")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {list_length}")
        .selectExpr("user_pseudo_id", "bigint(position) AS list_position", "page_path")
    )


def content_recommendations(
    spark: SparkSession,
    data_dir: str,
    last_shard: str = "20201231",
    list_length: int = 10,
) -> DataFrame:
    """Rank unread catalogued pages for each user, based on page views up to ``last_shard``."""
    history_df = only(read_events(spark, data_dir), PAGE_VIEW).filter(
        F.col("shard_date") <= last_shard
    )
    content_df = read_taxonomy(spark, data_dir).filter(
        F.col("content_category") != NAVIGATION_CATEGORY
    )
    views_df = flatten(history_df, having=["user_pseudo_id", "page_path"])
    reads_df = (
        join_lookup(views_df, content_df, ["page_path"], "inner")
        .select(*views_df.columns)
        .distinct()
    )
    return recommend(materialise(reads_df), list_length)
