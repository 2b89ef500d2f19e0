"""Content metrics categorised by the editorial page taxonomy instead of by path rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.operators.lookup import join_lookup
from readtrail.reports.content import content_performance, select_reading_events
from readtrail.sources.tables import (
    REPORTING_PERIOD,
    ShardRange,
    read_events,
    read_taxonomy,
)
from readtrail.vocabulary import ENGAGEMENT_THRESHOLD_MS, OTHER, PAGE_VIEW


def with_taxonomy_category(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the taxonomy category of each ``page_path``, defaulting to ``Other``."""
    return join_lookup(df, taxonomy, ["page_path"], "left").fillna(
        OTHER, ["content_category"]
    )


def content_by_taxonomy(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Build the content report with each page's category taken from the taxonomy."""
    report = content_performance(spark, data_dir, shards)
    return (
        with_taxonomy_category(
            report.drop("content_category"), read_taxonomy(spark, data_dir)
        )
        .select(*report.columns)
        .orderBy(F.desc("engaged_sessions"), "page_path")
    )


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the taxonomy with traffic, flagging uncategorised pages and pages with no views."""
    views = only(read_events(spark, data_dir), PAGE_VIEW)
    viewed_pages = (
        flatten(views, "shard_date", having=["page_path"])
        .groupBy("page_path")
        .agg(*measure_columns("events", "last_shard"))
    )
    taxonomy_pages = read_taxonomy(spark, data_dir).selectExpr("*", "true AS listed")
    status_sql = """
        CASE WHEN events IS NULL THEN 'unviewed'
             WHEN listed IS NULL THEN 'uncatalogued'
             WHEN content_category IS NULL THEN 'unlabelled'
             ELSE 'catalogued' END
    """
    return viewed_pages.join(taxonomy_pages, "page_path", "full").selectExpr(
        "page_path",
        f"{status_sql} AS status",
        "content_category",
        "coalesce(events, 0) AS page_views",
        "last_shard",
    )


def category_performance(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
) -> DataFrame:
    """Compute reach and engagement per taxonomy category over all pages, counting sessions once."""
    events = with_taxonomy_category(
        select_reading_events(read_events(spark, data_dir, shards)),
        read_taxonomy(spark, data_dir),
    )
    # Grouping sets produce a row per page, per user and per session of a category in one shuffle.
    entity_columns = ("page_path", "user_pseudo_id", "session_id")
    entity_totals = events.groupingSets(
        [("content_category", column) for column in entity_columns],
        "content_category",
        *entity_columns,
    ).agg(*measure_columns("page_views", "engagement_ms", "pdf_downloads"))
    return entity_totals.groupBy("content_category").agg(
        *named_columns(
            pages="count(page_path)",
            page_views="sum(page_views) FILTER (WHERE page_path IS NOT NULL)",
            users="count(user_pseudo_id)",
            sessions="count(session_id)",
            engaged_sessions=f"count(session_id) FILTER (WHERE engagement_ms > {engaged_ms})",
            download_sessions="count(session_id) FILTER (WHERE pdf_downloads > 0)",
        )
    )
