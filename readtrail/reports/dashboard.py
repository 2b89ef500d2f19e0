"""Source tables for the charts of the four-page dashboard.

Each chart is derived from one report, live or published, and has a job that builds it from the
event log. Charts sum report rows, so a session with two dates, pages or traffic sources is counted
twice, and rows that a report filters out are missing. Use ``category_performance`` and
``audience_cube`` for exact totals.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.functions.rates import percent, rounded_ratio
from readtrail.operators.lanes import hash_bucket, with_group_totals
from readtrail.reports.content import content_performance
from readtrail.reports.funnel import event_funnel
from readtrail.reports.sessions import sessions_daily
from readtrail.reports.traffic import traffic_source
from readtrail.sources.tables import (
    REPORTING_DAY,
    REPORTING_PERIOD,
    ShardRange,
    read_events,
)
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import MODULE_COMPLETION, MODULE_START

TIME_SERIES_DAYS = 90
TABLE_PAGE_SIZE = 20

# Report columns displayed by each table or chart.
FUNNEL_CHART_COLUMNS = ("stage_order", "funnel_stage", "sessions")
FUNNEL_TABLE_COLUMNS = (
    "funnel_stage",
    "sessions",
    "users",
    "drop_off_from_prev_pct",
    "cumulative_conversion_pct",
)
CONTENT_TABLE_COLUMNS = (
    "content_category",
    "page_path",
    "unique_sessions",
    "engaged_sessions",
    "page_engagement_rate_pct",
    "avg_time_on_page_sec",
    "pdf_downloads",
)
TRAFFIC_TABLE_COLUMNS = (
    "channel_group",
    "source",
    "medium",
    "sessions",
    "engagement_rate_pct",
    "avg_engagement_seconds",
    "cme_completions",
    "cme_completion_rate_pct",
)


def build_scorecards(daily: DataFrame) -> DataFrame:
    """Compute headline metrics from a daily report. The mean rate weights all dates equally."""
    # Sum integer basis points so the result is exact and independent of row order.
    total_basis_points = "sum(bigint(round(100 * engagement_rate_pct)))"
    return daily.agg(
        *named_columns(
            total_sessions="sum(sessions)",
            engaged_sessions="sum(engaged_sessions)",
            avg_engagement_rate_pct=rounded_ratio(
                total_basis_points, "100 * count(*)", 2
            ),
            cme_completions="sum(cme_completions)",
        )
    )


def filter_recent_days(
    daily: DataFrame, as_of: date, days: int = TIME_SERIES_DAYS
) -> DataFrame:
    """Return a daily report's session counts for the ``days`` dates ending on ``as_of``."""
    return (
        daily.filter(
            f"date_diff(DATE '{as_of.isoformat()}', date) BETWEEN 0 AND {days - 1}"
        )
        .select("date", "sessions", "engaged_sessions")
        .orderBy("date")
    )


def compute_completion_rate(counts: DataFrame) -> DataFrame:
    """Divide total completions by total starts in a daily report or any DataFrame with both."""
    totals = counts.agg(*sum_columns("cme_completions", "cme_starts")).fillna(0)
    return totals.withColumn(
        "cme_completion_rate_pct", percent("cme_completions", "cme_starts", 1)
    )


def rank_content_rows(content: DataFrame) -> DataFrame:
    """Return the content table with rows numbered by engaged sessions, highest first.

    The window is unpartitioned because the report is already limited to its top pages.
    """
    position = F.row_number().over(
        Window.orderBy(F.desc("engaged_sessions"), "page_path")
    )
    return content.select(
        position.cast("long").alias("row_position"), *CONTENT_TABLE_COLUMNS
    )


def paginate_content(
    content: DataFrame, page: int | None = None, page_size: int = TABLE_PAGE_SIZE
) -> DataFrame:
    """Split the content table into zero-indexed pages, returning only ``page`` if it is given."""
    if page_size < 1:
        raise ValueError("a table page holds at least one row")
    paginated = rank_content_rows(content).selectExpr(
        f"(row_position - 1) DIV {page_size} AS table_page", "*"
    )
    if page is not None:
        paginated = paginated.filter(f"table_page = {page}")
    return paginated.orderBy("row_position")


def filter_by_categories(content: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Filter a content report by category. Pages outside the report's top N remain excluded."""
    return content.filter(F.col("content_category").isin(list(categories)))


def build_category_bar_chart(content: DataFrame) -> DataFrame:
    """Sum a content report's engaged sessions per category, in descending order."""
    return (
        content.groupBy("content_category")
        .agg(*sum_columns("engaged_sessions"))
        .orderBy(F.desc("engaged_sessions"), "content_category")
    )


def build_page_bubble_chart(content: DataFrame) -> DataFrame:
    """Select the columns that set the colour, position and size of each page's bubble."""
    return content.select(
        "page_path",
        "content_category",
        "avg_time_on_page_sec",
        "scroll_depth_75_rate_pct",
        "unique_sessions",
    )


def compute_channel_shares(traffic: DataFrame) -> DataFrame:
    """Sum a traffic report's sessions per channel and compute each channel's share of the total."""
    channels = traffic.groupBy("channel_group").agg(*sum_columns("sessions"))
    return (
        channels.selectExpr("*", "sum(sessions) OVER () AS total")
        .select(*channels.columns, percent("sessions", "total").alias("share_pct"))
        .orderBy(F.desc("sessions"), "channel_group")
    )


def with_heatmap_scores(traffic: DataFrame) -> DataFrame:
    """Add min-max scaled scores (0 to 1) for both traffic rates; null if a rate is constant.

    The report has one row per source and medium, so its size is unbounded. It is read twice, so
    pass a materialised DataFrame.
    """
    rates = {
        "engagement": "engagement_rate_pct",
        "completion": "cme_completion_rate_pct",
    }
    bounds = {
        f"{name}_{bound}": (bound, rate)
        for name, rate in rates.items()
        for bound in ("min", "max")
    }
    score_exprs = [
        f"try_divide({rate} - {name}_min, {name}_max - {name}_min) AS {name}_heat"
        for name, rate in rates.items()
    ]
    return (
        with_group_totals(traffic, [], hash_bucket("source", "medium"), **bounds)
        .selectExpr(*TRAFFIC_TABLE_COLUMNS, *score_exprs)
        .orderBy(F.desc("sessions"), "source", "medium")
    )


def build_all_charts(
    reports: Mapping[str, DataFrame], as_of: date
) -> dict[str, DataFrame]:
    """Build every chart from the four stored reports, keyed by job name."""
    daily = reports["sessions_daily"]
    content = reports["content_performance"]
    funnel = reports["event_funnel"].orderBy("stage_order")
    traffic = reports["traffic_source"]
    return {
        "overview_scorecards": build_scorecards(daily),
        "sessions_time_series": filter_recent_days(daily, as_of),
        "content_table_pages": paginate_content(content),
        "engagement_by_category": build_category_bar_chart(content),
        "time_vs_scroll": build_page_bubble_chart(content),
        "funnel_steps": funnel.select(*FUNNEL_CHART_COLUMNS),
        "overall_completion_rate": compute_completion_rate(daily),
        "funnel_detail": funnel.select(*FUNNEL_TABLE_COLUMNS),
        "channel_share": compute_channel_shares(traffic),
        "traffic_heat_table": with_heatmap_scores(traffic),
    }


def overview_scorecards(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the overview page's scorecards: sessions, engagement and completions."""
    return build_scorecards(sessions_daily(spark, data_dir, shards))


def sessions_time_series(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    as_of: date = REPORTING_DAY,
    days: int = TIME_SERIES_DAYS,
) -> DataFrame:
    """Build the overview chart: sessions and engaged sessions for each recent date with data."""
    return filter_recent_days(sessions_daily(spark, data_dir, shards), as_of, days)


def content_table_pages(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    page: int | None = None,
    page_size: int = TABLE_PAGE_SIZE,
) -> DataFrame:
    """Build the content table, ranked by engaged sessions: all table pages, or only ``page``."""
    return paginate_content(
        content_performance(spark, data_dir, shards), page, page_size
    )


def engagement_by_category(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the content page's bar chart: engaged sessions of the top pages, per category."""
    return build_category_bar_chart(content_performance(spark, data_dir, shards))


def time_vs_scroll(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the content page's bubble chart: time on page against scroll rate for the top pages."""
    return build_page_bubble_chart(content_performance(spark, data_dir, shards))


def content_category_filter(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    categories: Sequence[str] = ("CME Module", "Clinical Journal"),
) -> DataFrame:
    """Filter the content table to ``categories`` and add each category's total engaged sessions."""
    ranked = rank_content_rows(
        filter_by_categories(content_performance(spark, data_dir, shards), categories)
    )
    category_total = F.sum("engaged_sessions").over(
        Window.partitionBy("content_category")
    )
    return ranked.withColumn("category_engaged_sessions", category_total).orderBy(
        "row_position"
    )


def funnel_steps(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the funnel chart: sessions per stage, in stage order."""
    return event_funnel(spark, data_dir, shards).select(*FUNNEL_CHART_COLUMNS)


def funnel_detail(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the funnel page's table: sessions, users, drop-off and conversion, in stage order."""
    return event_funnel(spark, data_dir, shards).select(*FUNNEL_TABLE_COLUMNS)


def overall_completion_rate(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the funnel page's scorecard: total module completions as a percentage of total starts.

    The counts match the daily report's totals but are aggregated from the scan without a group-by.
    """
    events = only(read_events(spark, data_dir, shards), MODULE_START, MODULE_COMPLETION)
    module_events = flatten(events, "event_name", having=["session_id"])
    return compute_completion_rate(
        module_events.agg(*measure_columns("cme_completions", "cme_starts"))
    )


def channel_share(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the traffic page's donut chart: sessions per channel and each channel's share."""
    return compute_channel_shares(traffic_source(spark, data_dir, shards))


def traffic_table(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the traffic page's table, with the largest traffic source first."""
    return traffic_source(spark, data_dir, shards).select(*TRAFFIC_TABLE_COLUMNS)


def traffic_heat_table(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the traffic page's table with heatmap scores for engagement and completion rates."""
    return with_heatmap_scores(materialise(traffic_table(spark, data_dir, shards)))
