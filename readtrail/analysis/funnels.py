"""Funnels beyond the standard report: configured, segmented, ordered and per module."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import SECOND_US
from readtrail.functions.expressions import named_columns
from readtrail.operators.lookup import join_lookup
from readtrail.operators.median import exact_median
from readtrail.operators.sequences import reach_in_order
from readtrail.reports.funnel import (
    LEARNING_FUNNEL,
    Stage,
    select_funnel_events,
    pad_missing_stages,
    with_funnel_rates,
    with_stage_order,
)
from readtrail.sources.tables import (
    REPORTING_PERIOD,
    ShardRange,
    read_events,
    read_table,
)
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import (
    MODULE_COMPLETION,
    MODULE_START,
    PAGE_VIEW,
    SESSION_KEYS,
)

MODULE_STEPS = (
    Stage("Module start", MODULE_START),
    Stage("Completion", MODULE_COMPLETION),
)
MODULE_FUNNEL = (Stage("Module page view", PAGE_VIEW, "/cme/"), *MODULE_STEPS)

# Maps each funnel breakdown dimension to its source event field.
SEGMENT_FIELDS = {
    "platform": "platform",
    "device": "device_category",
    "browser": "browser",
    "country": "country",
}


def configured_funnels(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the funnel report for every funnel in ``funnel_stages`` in one scan of the events."""
    stages = read_table(spark, data_dir, "funnel_stages")
    events = select_funnel_events(read_events(spark, data_dir, shards))
    stage_counts = (
        join_lookup(events, stages, ["event_name"], "inner")
        .filter("path_fragment IS NULL OR contains(page_path, path_fragment)")
        .groupBy("stage_id")
        .agg(*measure_columns("users", "sessions"))
    )
    stage_order = F.row_number().over(
        Window.partitionBy("funnel_name").orderBy("stage_id")
    )
    numbered_stages = stages.join(stage_counts, "stage_id", "left").select(
        "funnel_name",
        stage_order.cast("long").alias("stage_order"),
        "stage_label",
        "users",
        "sessions",
    )
    return with_funnel_rates(numbered_stages.fillna(0), "funnel_name")


def funnel_by_segment(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Break down the funnel report by platform, device, browser and country to compare drop-off."""
    events = select_funnel_events(
        read_events(spark, data_dir, shards), *SEGMENT_FIELDS.values()
    )
    stage_events = with_stage_order(events, LEARNING_FUNNEL).select(
        *named_columns(reached="stage_order", **SEGMENT_FIELDS), *SESSION_KEYS
    )
    stage_counts = (
        stage_events.unpivot(
            ["reached", *SESSION_KEYS], list(SEGMENT_FIELDS), "dimension", "segment"
        )
        .groupBy("dimension", "segment", "reached")
        .agg(*measure_columns("users", "sessions"))
    )
    count_exprs = {
        name: f"sum(IF(reached = stage_order, {name}, 0))"
        for name in ("users", "sessions")
    }
    padded_counts = (
        stage_counts.selectExpr(
            "*", f"explode(sequence(1L, {len(LEARNING_FUNNEL)})) AS stage_order"
        )
        .groupBy("dimension", "segment", "stage_order")
        .agg(*named_columns(**count_exprs))
    )
    return with_funnel_rates(padded_counts, "dimension", "segment")


def compute_stage_times(
    events: DataFrame, keys: Sequence[str], stages: Sequence[Stage]
) -> DataFrame:
    """Return the time each stage was reached, for each ``keys`` group that entered the funnel."""
    fields = {"event_name", "page_path"}.difference(keys)
    flat_events = flatten(events, *sorted(fields), having=[*keys, "event_timestamp"])
    stage_events = with_stage_order(flat_events, stages).select(
        *keys, "event_timestamp", "stage_order"
    )
    return reach_in_order(stage_events.distinct(), keys, len(stages)).filter(
        "reached_1 IS NOT NULL"
    )


def compute_ordered_funnel(events: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Compute an ordered funnel for the given events and stages. See ``ordered_cme_funnel``."""
    wait_exprs = ["1L, bigint(NULL)"] + [
        f"{stage}L, reached_{stage} - reached_{stage - 1}"
        for stage in range(2, len(stages) + 1)
    ]
    reached_stages = (
        compute_stage_times(events, SESSION_KEYS, stages)
        .selectExpr(
            "user_pseudo_id",
            f"stack({len(stages)}, {', '.join(wait_exprs)}) AS (stage_order, wait_us)",
        )
        .filter("stage_order = 1 OR wait_us IS NOT NULL")
    )
    stage_metrics = (
        pad_missing_stages(reached_stages, len(stages))
        .groupBy("stage_order")
        .agg(
            *named_columns(visits="count(user_pseudo_id)", wait_us="avg(wait_us)"),
            *measure_columns("users"),
        )
    )
    conversion_expr = "try_divide(visits, lag(visits) OVER (ORDER BY stage_order))"
    return stage_metrics.selectExpr(
        "stage_order",
        "visits",
        "users",
        f"100 * (1 - {conversion_expr}) AS drop_off_from_prev_pct",
        f"wait_us / {SECOND_US} AS avg_seconds_from_prev",
    ).orderBy("stage_order")


def ordered_cme_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits that view a module page, start a module and complete one, in that order.

    Unlike the standard funnel, counts never increase between stages, and each step is timed.
    """
    return compute_ordered_funnel(read_events(spark, data_dir), MODULE_FUNNEL)


def module_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each module's completion rate and median time to complete, across user sessions."""
    stage_times = compute_stage_times(
        read_events(spark, data_dir), ["user_pseudo_id", "page_path"], MODULE_STEPS
    )
    attempts = materialise(
        stage_times.selectExpr("page_path", "reached_2 - reached_1 AS duration_us")
    )
    module_counts = attempts.groupBy("page_path").agg(
        *named_columns(starters="count(*)", completers="count(duration_us)")
    )
    medians = exact_median(attempts, ["page_path"], "duration_us")
    return module_counts.join(medians, "page_path", "left").selectExpr(
        *module_counts.columns,
        "100 * completers / starters AS completion_pct",
        f"median / {SECOND_US} AS median_seconds",
    )
