"""Content performance report: the top pages by engagement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.functions.labels import CATEGORY_RULES, CategoryRule, content_category
from readtrail.functions.rates import mean_seconds, percent
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.vocabulary import (
    ENGAGEMENT_THRESHOLD_MS,
    IS_DOWNLOAD,
    IS_SCROLL,
    PAGE_VIEW,
    PDF_DOWNLOAD,
    SCROLL,
    USER_ENGAGEMENT,
)

# Events that count as reading a page. Time on page excludes engagement time from other events.
READING_EVENTS = (PAGE_VIEW, SCROLL, PDF_DOWNLOAD, USER_ENGAGEMENT)

# Pages below the session minimum are dropped as noise; the report lists the top N of the rest.
MIN_PAGE_SESSIONS = 10
TOP_PAGES = 50


def select_reading_events(events: DataFrame) -> DataFrame:
    """Return the flattened reading events that have a page path and a session ID."""
    fields = ("user_pseudo_id", "event_name", "engagement_time_msec")
    return flatten(
        only(events, *READING_EVENTS), *fields, having=["page_path", "session_id"]
    )


def aggregate_page_sessions(events: DataFrame) -> DataFrame:
    """Aggregate activity per page and session ID. Users who share an ID are grouped together."""
    return (
        select_reading_events(events)
        .groupBy("page_path", "session_id")
        .agg(
            *measure_columns("page_views", "engagement_ms"),
            *named_columns(
                scrolled=f"any({IS_SCROLL})", downloaded=f"any({IS_DOWNLOAD})"
            ),
        )
    )


def summarise_pages(
    page_sessions: DataFrame,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> DataFrame:
    """Compute the report metrics for every page from the output of ``aggregate_page_sessions``."""
    page_totals = page_sessions.groupBy("page_path").agg(
        *sum_columns("page_views", "engagement_ms"),
        *named_columns(
            unique_sessions="count(*)",
            engaged_sessions=f"count_if(engagement_ms > {engaged_ms})",
            timed="count(engagement_ms)",
            scrolled="count_if(scrolled)",
            pdf_downloads="count_if(downloaded)",
        ),
    )
    return page_totals.select(
        "page_path",
        content_category(rules=rules).alias("content_category"),
        "page_views",
        "unique_sessions",
        "engaged_sessions",
        percent("engaged_sessions", "unique_sessions").alias(
            "page_engagement_rate_pct"
        ),
        mean_seconds("engagement_ms", "timed").alias("avg_time_on_page_sec"),
        percent("scrolled", "unique_sessions").alias("scroll_depth_75_rate_pct"),
        "pdf_downloads",
    )


def build_content_report(
    events: DataFrame,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    min_sessions: int = MIN_PAGE_SESSIONS,
    top_n: int = TOP_PAGES,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> DataFrame:
    """Build the ``content_performance`` report from any DataFrame of events."""
    return (
        summarise_pages(aggregate_page_sessions(events), engaged_ms, rules)
        .filter(f"unique_sessions >= {min_sessions}")
        .orderBy(F.desc("engaged_sessions"), "page_path")
        .limit(top_n)
    )


def content_performance(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    min_sessions: int = MIN_PAGE_SESSIONS,
    top_n: int = TOP_PAGES,
) -> DataFrame:
    """Return the top pages by engaged sessions, with category, time on page, scrolls and downloads.

    Engagement is based only on a session's time on that page. ``pdf_downloads`` counts sessions,
    whereas the daily report counts events. The scroll rate includes scrolls of any depth.
    """
    return build_content_report(
        read_events(spark, data_dir, shards), engaged_ms, min_sessions, top_n
    )


def page_rollup(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
) -> DataFrame:
    """Return the content report's metrics for all pages, including the long tail it excludes."""
    return summarise_pages(
        aggregate_page_sessions(read_events(spark, data_dir, shards)), engaged_ms
    )


def page_session_rollup(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the content report's detail: views, time, scroll and download per page and session."""
    return aggregate_page_sessions(read_events(spark, data_dir, shards))
