"""Page navigation analysis. Within a visit, views are ordered by timestamp, then by page path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import named_columns
from readtrail.operators.cooccurrence import frequent_pairs
from readtrail.operators.graphs import hop_distances, page_rank
from readtrail.operators.lanes import (
    BUCKET,
    hash_bucket,
    with_group_totals,
    with_range_buckets,
)
from readtrail.operators.sequences import with_previous
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import (
    IS_COMPLETION,
    IS_MODULE_START,
    IS_PAGE_VIEW,
    MODULE_COMPLETION,
    MODULE_START,
    PAGE_VIEW,
    SESSION_KEYS,
)

# Maps each output column to its page's offset, in steps before the module start.
PRECEDING_PAGE_OFFSETS = {"third_last_page": 3, "second_last_page": 2, "last_page": 1}

_VISIT_COUNT_SQL = f"count(DISTINCT {', '.join(SESSION_KEYS)})"


def get_views_with_previous_page(events: DataFrame) -> DataFrame:
    """Return each visit's distinct page views, with the preceding page in ``previous``."""
    views = flatten(
        only(events, PAGE_VIEW), having=[*SESSION_KEYS, "event_timestamp", "page_path"]
    )
    return with_previous(views.distinct(), SESSION_KEYS, "page_path")


def _count_page_transitions(views: DataFrame) -> DataFrame:
    """Count page transitions. ``source`` is null on entry and equals ``target`` on a reload."""
    return views.groupBy(*named_columns(source="previous", target="page_path")).agg(
        *named_columns(weight="count(*)")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each page's outgoing transitions, excluding reloads."""
    transitions = (
        get_views_with_previous_page(read_events(spark, data_dir))
        .filter("previous != page_path")
        .groupBy(*named_columns(from_page="previous", to_page="page_path"))
        .agg(*named_columns(moves="count(*)", visits=_VISIT_COUNT_SQL))
    )
    return with_group_totals(
        materialise(transitions),
        ["from_page"],
        hash_bucket("to_page"),
        departures=("sum", "moves"),
    ).selectExpr(*transitions.columns, "moves / departures AS share")


def _trim_to_conversion_path(
    steps: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Keep each partition's first module start, last completion and page views up to that start.

    Consecutive reloads are collapsed, and only the last few pages are kept, numbered in
    ``steps_back``.
    """
    partition_window = Window.partitionBy(*partition_keys)
    latest_first_window = Window.partitionBy(*partition_keys, "event_name").orderBy(
        F.desc("event_timestamp"), F.desc("page")
    )
    is_on_path = f"""
        CASE WHEN {IS_COMPLETION} THEN event_timestamp = completed_us
             ELSE coalesce(event_timestamp <= started_us, true) END
    """
    first_start_us = F.expr(f"min(IF({IS_MODULE_START}, event_timestamp, NULL))").over(
        partition_window
    )
    last_completion_us = F.expr(
        f"max(IF({IS_COMPLETION}, event_timestamp, NULL))"
    ).over(partition_window)
    return (
        steps.withColumns(
            {"started_us": first_start_us, "completed_us": last_completion_us}
        )
        .filter(is_on_path)
        .withColumn("following", F.lag("page").over(latest_first_window))
        .filter("coalesce(page != following, true)")
        .withColumn("steps_back", F.row_number().over(latest_first_window))
        .filter(f"steps_back <= {len(PRECEDING_PAGE_OFFSETS)}")
    )


def paths_to_module_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and completed visits by the last three pages before the first module start.

    Steps are first trimmed within range buckets, so only a few rows per bucket reach the per-visit
    window.
    """
    events = only(
        read_events(spark, data_dir), PAGE_VIEW, MODULE_START, MODULE_COMPLETION
    )
    steps = (
        flatten(
            events, "event_name", "page_path", having=[*SESSION_KEYS, "event_timestamp"]
        )
        .filter(f"page_path IS NOT NULL OR NOT {IS_PAGE_VIEW}")
        .selectExpr(
            "* EXCEPT (page_path)", f"IF({IS_PAGE_VIEW}, page_path, NULL) AS page"
        )
        .distinct()
    )
    bucketed_steps = with_range_buckets(
        steps, *SESSION_KEYS, "event_timestamp", "page IS NULL", "page"
    )
    trimmed_steps = _trim_to_conversion_path(
        bucketed_steps, [*SESSION_KEYS, BUCKET]
    ).select(*steps.columns)
    page_exprs = {
        name: f"max(IF(steps_back = {n}, page, NULL))"
        for name, n in PRECEDING_PAGE_OFFSETS.items()
    }
    visit_paths = (
        _trim_to_conversion_path(trimmed_steps, SESSION_KEYS)
        .filter("started_us IS NOT NULL")
        .groupBy(*SESSION_KEYS)
        .agg(*named_columns(**page_exprs, completed="any(completed_us >= started_us)"))
    )
    return visit_paths.groupBy(*PRECEDING_PAGE_OFFSETS).agg(
        *named_columns(visits="count(*)", completed_visits="count_if(completed)")
    )


def co_viewed_pages(
    spark: SparkSession, data_dir: str, min_visits: int = 3
) -> DataFrame:
    """Find pairs of pages viewed in the same visits, for related-content links.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    views = flatten(
        only(read_events(spark, data_dir), PAGE_VIEW),
        having=[*SESSION_KEYS, "page_path"],
    )
    basket_items = materialise(
        views.distinct().selectExpr(
            "concat(session_id, ':', user_pseudo_id) AS basket", "page_path AS item"
        )
    )
    (total_visits,) = basket_items.selectExpr("count(DISTINCT basket)").first()
    return (
        frequent_pairs(basket_items, min_visits)
        .toDF("page_a", "page_b", "visits_both", "visits_a", "visits_b")
        .selectExpr(
            "*",
            f"visits_both * {total_visits}D / (double(visits_a) * visits_b) AS lift",
        )
    )


def page_importance(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score pages by PageRank over the observed page transitions."""
    transitions = materialise(
        _count_page_transitions(
            get_views_with_previous_page(read_events(spark, data_dir))
        )
    )
    pages = transitions.selectExpr("target AS node").distinct()
    scores = page_rank(pages, transitions.filter("source != target"), damping)
    return scores.toDF("page_path", "importance")


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's hop distance from the most visited page, to find hard-to-reach content.

    Distances follow observed transitions. ``via_page`` is the predecessor on a shortest path, with
    ties broken by smallest page path. Both ``depth`` and ``via_page`` are null if unreachable.
    """
    views = materialise(
        get_views_with_previous_page(read_events(spark, data_dir)).drop(
            "event_timestamp"
        )
    )
    transitions = materialise(_count_page_transitions(views))
    edges = transitions.filter("source != target")
    most_visited_page = (
        views.groupBy(*named_columns(node="page_path"))
        .agg(*named_columns(visits=_VISIT_COUNT_SQL))
        .orderBy(F.desc("visits"), "node")
        .limit(1)
    )
    depths = hop_distances(edges, most_visited_page)
    predecessors = (
        edges.join(depths.toDF("source", "source_depth"), "source")
        .groupBy(*named_columns(node="target"))
        .agg(*named_columns(via="min(struct(source_depth, source)).source"))
    )
    return (
        transitions.selectExpr("target AS node")
        .distinct()
        .join(depths, "node", "left")
        .join(predecessors, "node", "left")
        .selectExpr(
            "node AS page_path", "depth", "IF(depth > 0, via, NULL) AS via_page"
        )
    )
