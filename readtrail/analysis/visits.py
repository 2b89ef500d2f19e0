"""Visit-level analyses. A visit is the set of events with the same user and session id.

The standard reports key sessions by id alone or split them at midnight; visits do neither. Every
job here uses a group-by with partial aggregation, so very large visits do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readtrail.events.fields import flatten
from readtrail.events.measures import MEASURES, measure_columns
from readtrail.functions.expressions import named_columns, quote, sum_columns
from readtrail.functions.rates import percent
from readtrail.reports.traffic import session_sources
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.sources.workspace import resolve_output_folder
from readtrail.vocabulary import (
    ENGAGEMENT_THRESHOLD_MS,
    IS_PAGE_VIEW,
    IS_SCROLL,
    IS_SESSION_START,
    MODULE_COMPLETION,
    SESSION_KEYS,
)

_ENGAGEMENT_FIELDS = ("event_name", "engagement_time_msec")


def _first_origin_sql(*origin_fields: str) -> str:
    """Return SQL for the ``origin_fields`` of a visit's first session start.

    Starts are ordered by timestamp, with ties broken by those fields, nulls last.
    """
    sort_keys = ", ".join(
        f"{name} IS NULL, {name}" for name in ("event_timestamp", *origin_fields)
    )
    return f"min(struct({sort_keys})) FILTER (WHERE {IS_SESSION_START})"


def _engagement_aggregates(engaged_ms: int) -> dict[str, str]:
    return {
        "engaged_visits": f"count_if(engagement_ms > {engaged_ms})",
        "avg_engagement_seconds": "try_divide(sum(engagement_ms), 1000 * count(engagement_ms))",
    }


def user_session_engagement(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Sum engagement time per user and session id, keeping groups with null keys."""
    events = flatten(
        read_events(spark, data_dir, shards), *SESSION_KEYS, "engagement_time_msec"
    )
    return events.groupBy(*SESSION_KEYS).agg(
        *named_columns(total_eng_ms=MEASURES["engagement_ms"])
    )


def visit_origins(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Return every traffic source that started each visit, with that visit's engagement time.

    Joining on both user and session id separates users that the traffic report merges under one
    id. Like that report, ``shards`` defaults to the reporting period.
    """
    origins = (
        session_sources(spark, data_dir, shards)
        .groupBy(*SESSION_KEYS, "source", "medium", "campaign")
        .agg(*named_columns(starts="count(*)"))
    )
    return origins.join(
        user_session_engagement(spark, data_dir, shards), list(SESSION_KEYS)
    )


def session_scroll_rate(
    spark: SparkSession, data_dir: str, shards: ShardRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute the site-wide share of visits with a scroll event, at any depth."""
    visits = (
        flatten(read_events(spark, data_dir, shards), "event_name", having=SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(*named_columns(scrolled=f"any({IS_SCROLL})"))
    )
    totals = visits.agg(
        *named_columns(visits="count(*)", scrolled_visits="count_if(scrolled)")
    )
    return totals.withColumn("scroll_rate_pct", percent("scrolled_visits", "visits"))


def engaged_sessions_full_rule(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
    conversions: Sequence[str] = (MODULE_COMPLETION,),
) -> DataFrame:
    """Classify each visit as engaged by time, by the full rule and by the collector's flag.

    The full rule also accepts a second page view or a conversion. The reports use time alone.
    """
    events = flatten(
        read_events(spark, data_dir, shards),
        *_ENGAGEMENT_FIELDS,
        "session_engaged",
        having=SESSION_KEYS,
    )
    visits = events.groupBy(*SESSION_KEYS).agg(
        *measure_columns("engagement_ms", "page_views"),
        *named_columns(
            conversions=f"count_if(event_name IN ({', '.join(map(quote, conversions))}))",
            collector_engaged="any(session_engaged <=> 1)",
        ),
    )
    is_engaged_by_time = f"coalesce(engagement_ms > {engaged_ms}, false)"
    return visits.selectExpr(
        *SESSION_KEYS,
        "engagement_ms AS total_eng_ms",
        "page_views",
        "conversions",
        f"{is_engaged_by_time} AS engaged_by_time",
        f"{is_engaged_by_time} OR page_views >= 2 OR conversions >= 1 AS engaged",
        "collector_engaged",
    )


def campaign_performance(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS,
) -> DataFrame:
    """Compute engagement and completions per campaign, attributing visits to their first start."""
    origin_fields = ("source", "medium", "campaign")
    events = read_events(spark, data_dir, shards)
    visits = (
        flatten(
            events,
            *_ENGAGEMENT_FIELDS,
            "event_timestamp",
            *origin_fields,
            having=SESSION_KEYS,
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            *named_columns(origin=_first_origin_sql(*origin_fields)),
            *measure_columns("engagement_ms", "cme_starts", "cme_completions"),
        )
        .filter("origin IS NOT NULL")
    )
    return visits.groupBy(*(f"origin.{name}" for name in origin_fields)).agg(
        *named_columns(
            visits="count(*)",
            users=MEASURES["users"],
            **_engagement_aggregates(engaged_ms),
        ),
        *sum_columns("cme_starts", "cme_completions"),
    )


def new_vs_returning(
    spark: SparkSession, data_dir: str, engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
) -> DataFrame:
    """Compare new and returning visits by visit start date."""
    visits = (
        flatten(
            read_events(spark, data_dir),
            *_ENGAGEMENT_FIELDS,
            "date",
            "session_number",
            having=SESSION_KEYS,
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            *named_columns(date="min(date)", number="min(session_number)"),
            *measure_columns("engagement_ms", "cme_completions"),
        )
    )
    visitor_type_sql = "CASE WHEN number = 1 THEN 'new' WHEN number > 1 THEN 'returning' ELSE 'unknown' END"
    return visits.groupBy("date", *named_columns(visitor_type=visitor_type_sql)).agg(
        *named_columns(visits="count(*)", **_engagement_aggregates(engaged_ms)),
        *sum_columns("cme_completions"),
    )


def summarise_visits(events: DataFrame) -> DataFrame:
    """Aggregate any DataFrame of events into ``visit_facts`` rows."""
    fields = (*_ENGAGEMENT_FIELDS, "page_path", "source", "medium")
    page_view_sql = f"IF({IS_PAGE_VIEW} AND page_path IS NOT NULL, struct(event_timestamp, page_path), NULL)"
    origin_sql = _first_origin_sql("source", "medium")
    return (
        flatten(events, *fields, having=[*SESSION_KEYS, "event_timestamp"])
        .groupBy(*SESSION_KEYS)
        .agg(
            *named_columns(start_us=MEASURES["first_us"], end_us=MEASURES["last_us"]),
            *measure_columns(
                "events", "page_views", "cme_starts", "cme_completions", "pdf_downloads"
            ),
            *named_columns(
                engagement_ms=MEASURES["engagement_ms"],
                landing_page=f"min({page_view_sql}).page_path",
                exit_page=f"max({page_view_sql}).page_path",
                source=f"({origin_sql}).source",
                medium=f"({origin_sql}).medium",
            ),
        )
    )


def visit_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per visit, with times, landing and exit page, traffic source and outcomes.

    Analysts query this fact table, ``visits`` under ``output_dir``, instead of the raw events.
    """
    visits = summarise_visits(read_events(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "visits")
    table = StoredTable(spark, f"{folder}/visits", visits.schema)
    table.overwrite(visits)
    return table.read()
