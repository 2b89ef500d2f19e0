"""Page-level metrics: weekly rankings, landing and exit pages, and scroll depth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import week_start
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.functions.labels import content_category
from readtrail.sources.tables import read_events
from readtrail.vocabulary import (
    ENGAGEMENT_THRESHOLD_MS,
    IS_PAGE_VIEW,
    IS_SCROLL,
    PAGE_VIEW,
    SCROLL,
    SESSION_KEYS,
)

# The collector fires a scroll event at this depth, in percent, unless the event specifies another.
DEFAULT_SCROLL_DEPTH = 90
SCROLL_DEPTH_THRESHOLDS = (25, 50, 75, 90)


def weekly_top_pages(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top pages by sessions per category and week, with the previous week's sessions."""
    views = only(read_events(spark, data_dir), PAGE_VIEW)
    weekly_sessions = (
        flatten(views, having=["page_path", "date", "session_id"])
        .groupBy("page_path", week_start("date").alias("week_start"))
        .agg(*measure_columns("sessions"))
    )
    previous_week_window = (
        Window.partitionBy("page_path")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("week_start", "content_category").orderBy(
        F.desc("sessions"), "page_path"
    )
    return (
        weekly_sessions.withColumns(
            {
                "previous_sessions": F.sum("sessions").over(previous_week_window),
                "content_category": content_category(),
            }
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n}")
        .selectExpr(
            "week_start",
            "content_category",
            "bigint(position) AS page_position",
            "page_path",
            "sessions",
            "coalesce(previous_sessions, 0) AS previous_sessions",
        )
    )


def landing_and_exit_pages(
    spark: SparkSession, data_dir: str, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
) -> DataFrame:
    """Count visits, landings and exits per page, and the landings that engage or complete."""
    fields = ("event_name", "page_path", "engagement_time_msec")
    visit_pages = (
        flatten(
            read_events(spark, data_dir),
            *fields,
            having=[*SESSION_KEYS, "event_timestamp"],
        )
        .groupBy(
            *SESSION_KEYS, *named_columns(page=f"IF({IS_PAGE_VIEW}, page_path, NULL)")
        )
        .agg(
            *measure_columns("first_us", "last_us", "engagement_ms", "cme_completions")
        )
    )
    # One shuffle yields both per-page rows (``page`` is set) and per-visit rows (``page`` is null).
    totals = (
        visit_pages.selectExpr("*", "page AS viewed")
        .groupingSets([SESSION_KEYS, ("page",)], *SESSION_KEYS, "page")
        .agg(
            *named_columns(
                stays="count(*)",
                landing="min(IF(viewed IS NULL, NULL, struct(first_us, viewed))).viewed",
                exit="max(IF(viewed IS NULL, NULL, struct(last_us, viewed))).viewed",
            ),
            *sum_columns("engagement_ms", "cme_completions"),
        )
        .filter("landing IS NOT NULL")
    )
    role_map_expr = (
        "IF(page IS NULL, map('landing', landing, 'exit', exit), map('stay', page))"
    )
    return (
        totals.selectExpr("*", f"explode({role_map_expr}) AS (role, page_path)")
        .groupBy("page_path")
        .agg(
            *named_columns(
                visits="sum(IF(role = 'stay', stays, 0))",
                landings="count_if(role = 'landing')",
                exits="count_if(role = 'exit')",
                engaged_landings=f"count_if(role = 'landing' AND engagement_ms > {engaged_ms})",
                completing_landings="count_if(role = 'landing' AND cme_completions > 0)",
            )
        )
    )


def scroll_depth_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits to each page that reach 25%, 50%, 75% and 90% scroll depth.

    ``readings`` counts the visits that viewed the page. The content report ignores the recorded
    scroll depth.
    """
    events = only(read_events(spark, data_dir), PAGE_VIEW, SCROLL)
    depth_expr = (
        f"IF({IS_SCROLL}, coalesce(percent_scrolled, {DEFAULT_SCROLL_DEPTH}), 0)"
    )
    visit_depths = (
        flatten(
            events,
            "event_name",
            "percent_scrolled",
            having=[*SESSION_KEYS, "page_path"],
        )
        .groupBy(*SESSION_KEYS, "page_path")
        .agg(*measure_columns("page_views"), *named_columns(depth=f"max({depth_expr})"))
        .filter("page_views > 0")
    )
    count_exprs = {
        f"reached_{threshold}": f"count_if(depth >= {threshold})"
        for threshold in SCROLL_DEPTH_THRESHOLDS
    }
    return visit_depths.groupBy("page_path").agg(
        *named_columns(readings="count(*)", **count_exprs)
    )
