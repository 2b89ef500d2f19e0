"""Funnel report from content view to module completion."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, quote
from readtrail.functions.rates import percent
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.vocabulary import (
    MODULE_COMPLETION,
    MODULE_START,
    PAGE_VIEW,
    SESSION_KEYS,
)


class Stage(NamedTuple):
    """A funnel stage, matched by event name and optionally by a substring of the page path."""

    label: str
    event_name: str
    path_fragment: str | None = None

    @property
    def condition(self) -> str:
        """The stage as a SQL predicate on ``event_name`` and ``page_path``."""
        condition = f"event_name = {quote(self.event_name)}"
        if self.path_fragment is not None:
            condition += f" AND contains(page_path, {quote(self.path_fragment)})"
        return condition


# Stages of the learning funnel, with the labels shown on the dashboard.
LEARNING_FUNNEL = (
    Stage("Stage 1: Content view", PAGE_VIEW),
    Stage("Stage 2: CME module start", MODULE_START),
    Stage("Stage 3: CME module complete", MODULE_COMPLETION),
)


def select_funnel_events(events: DataFrame, *fields: str) -> DataFrame:
    """Return the flattened events that funnel reports count: those with at least one parameter."""
    flat_events = flatten(
        events, *SESSION_KEYS, "event_name", "page_path", "param_entries", *fields
    )
    return flat_events.filter("param_entries > 0")


def with_stage_order(flat_events: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Explode flattened events into one row per matching stage, with a 1-based ``stage_order``."""
    stage_exprs = ", ".join(
        f"IF({stage.condition}, {n}L, NULL)" for n, stage in enumerate(stages, 1)
    )
    return (
        only(flat_events, *(stage.event_name for stage in stages))
        .selectExpr("*", f"explode(array({stage_exprs})) AS stage_order")
        .filter("stage_order IS NOT NULL")
    )


def pad_missing_stages(stage_events: DataFrame, num_stages: int) -> DataFrame:
    """Add a null placeholder row per stage so that unreached stages appear with zero counts."""
    placeholders = stage_events.sparkSession.range(
        1, num_stages + 1, numPartitions=1
    ).toDF("stage_order")
    return stage_events.unionByName(placeholders, allowMissingColumns=True)


def with_funnel_rates(stage_counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Add drop-off and conversion rates to per-stage counts, partitioned by ``partition_cols``."""
    stage_window = Window.partitionBy(*partition_cols).orderBy("stage_order")
    with_baselines = stage_counts.withColumns(
        {
            "previous": F.lag("sessions").over(stage_window),
            "top": F.first("sessions").over(stage_window),
        }
    )
    return with_baselines.select(
        *stage_counts.columns,
        percent("previous - sessions", "previous").alias("drop_off_from_prev_pct"),
        percent("sessions", "top").alias("cumulative_conversion_pct"),
    )


def build_funnel_report(
    events: DataFrame, stages: Sequence[Stage] = LEARNING_FUNNEL
) -> DataFrame:
    """Build the ``event_funnel`` report from any DataFrame of events and any list of stages."""
    stage_events = with_stage_order(select_funnel_events(events), stages).select(
        "stage_order", *SESSION_KEYS
    )
    labels = ", ".join(quote(stage.label) for stage in stages)
    stage_counts = (
        pad_missing_stages(stage_events, len(stages))
        .groupBy("stage_order")
        .agg(*measure_columns("users", "sessions"))
        .selectExpr(
            "stage_order",
            f"elt(int(stage_order), {labels}) AS funnel_stage",
            "users",
            "sessions",
        )
    )
    return with_funnel_rates(stage_counts).orderBy("stage_order")


def event_funnel(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Count users and sessions that view content, start a module and complete one, with drop-off.

    Stages are counted independently: a session can complete a module started in an earlier one, so
    drop-off can be negative. See ``ordered_cme_funnel`` for the strictly ordered version.
    """
    return build_funnel_report(read_events(spark, data_dir, shards))


def session_stage_flags(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the funnel report's detail: a flag for each stage reached, per user and session ID."""
    stage_events = with_stage_order(
        select_funnel_events(read_events(spark, data_dir, shards)), LEARNING_FUNNEL
    )
    stage_orders = range(1, len(LEARNING_FUNNEL) + 1)
    return stage_events.groupBy(*SESSION_KEYS).agg(
        *named_columns(
            **{
                f"reached_stage_{order}": f"any(stage_order = {order})"
                for order in stage_orders
            }
        )
    )
