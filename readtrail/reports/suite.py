"""Build the four reports and expose them as DataFrames, SQL views or one long-format table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from readtrail.analysis.rules import apply_channel_rules
from readtrail.analysis.taxonomy import with_taxonomy_category
from readtrail.reports.content import MIN_PAGE_SESSIONS, TOP_PAGES, build_content_report
from readtrail.reports.funnel import build_funnel_report
from readtrail.reports.sessions import build_daily_report
from readtrail.reports.traffic import MIN_SOURCE_SESSIONS, build_traffic_report
from readtrail.sources.shards import EventStore
from readtrail.sources.tables import (
    REPORTING_DAY,
    REPORTING_PERIOD,
    ShardRange,
    read_events,
    table_path,
)
from readtrail.vocabulary import ENGAGEMENT_THRESHOLD_MS

# Default lookback window of the dashboard's date filter.
DEFAULT_DAYS = 30


class ReportSpec(NamedTuple):
    """The names of a report's row identifier column and session count column."""

    item_column: str
    sessions_column: str = "sessions"


REPORTS = {
    "sessions_daily": ReportSpec("date"),
    "content_performance": ReportSpec("page_path", "unique_sessions"),
    "event_funnel": ReportSpec("funnel_stage"),
    "traffic_source": ReportSpec("source"),
}


@dataclass(frozen=True)
class ReportSettings:
    """Site-specific configuration for the four reports. The defaults give the standard reports.

    ``taxonomy`` and ``channel_rules`` are lookup tables that override the built-in rules.
    """

    taxonomy: DataFrame | None = None
    channel_rules: DataFrame | None = None
    engaged_ms: int = ENGAGEMENT_THRESHOLD_MS
    min_page_sessions: int = MIN_PAGE_SESSIONS
    top_pages: int = TOP_PAGES
    min_source_sessions: int = MIN_SOURCE_SESSIONS

    def version(self) -> str:
        """Return a fingerprint of all settings, including the contents of the lookup tables."""

        def fingerprint(value: object) -> object:
            if isinstance(value, DataFrame):
                return value.selectExpr(
                    "bit_xor(xxhash64(to_json(struct(*))))"
                ).first()[0]
            return value

        return repr([fingerprint(value) for value in vars(self).values()])


def build_all_reports(
    events: DataFrame, settings: ReportSettings = ReportSettings()
) -> dict[str, DataFrame]:
    """Lazily build the four reports from the same events, keyed by report name."""
    engaged_ms = settings.engaged_ms
    content = build_content_report(
        events, engaged_ms, settings.min_page_sessions, settings.top_pages
    )
    if settings.taxonomy is not None:
        labelled = with_taxonomy_category(
            content.drop("content_category"), settings.taxonomy
        )
        content = labelled.select(*content.columns).orderBy(
            F.desc("engaged_sessions"), "page_path"
        )
    traffic = build_traffic_report(events, engaged_ms, settings.min_source_sessions)
    if settings.channel_rules is not None:
        labelled = apply_channel_rules(
            traffic.drop("channel_group"), settings.channel_rules
        )
        traffic = labelled.select(*traffic.columns).orderBy(
            F.desc("sessions"), "source", "medium"
        )
    reports = (
        build_daily_report(events, engaged_ms),
        content,
        build_funnel_report(events),
        traffic,
    )
    return dict(zip(REPORTS, reports))


def create_views(reports: Mapping[str, DataFrame]) -> None:
    """Create or replace a temp view ``v_<name>`` for each report, without materialising it."""
    for name, df in reports.items():
        df.createOrReplaceTempView(f"v_{name}")


def unpivot_labelled_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union reports and charts with different schemas, one row per metric value."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        def first_column_expr(*columns: str) -> str:
            return (
                f"string({next((col for col in columns if col in df.columns), 'NULL')})"
            )

        metrics = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType) and field.name != "stage_order"
        ]
        id_exprs = {
            "table_name": f"'{name}'",
            "item": (
                first_column_expr(REPORTS[name].item_column)
                if name in REPORTS
                else first_column_expr()
            ),
            "medium": first_column_expr("medium"),
            "label": first_column_expr("content_category", "channel_group"),
        }
        return df.selectExpr(
            *(f"{expr} AS {alias}" for alias, expr in id_exprs.items()),
            *(f"double({metric}) AS {metric}" for metric in metrics),
        ).unpivot(list(id_exprs), metrics, "metric", "metric_value")

    return reduce(
        DataFrame.union, (unpivot_table(name, df) for name, df in tables.items())
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports to long format, dropping ``label`` as their rows are unique without it."""
    return (
        unpivot_labelled_tables(reports)
        .drop("label")
        .withColumnRenamed("table_name", "report")
    )


def reports_for_date_range(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    days: int = DEFAULT_DAYS,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Return all metrics of the four reports for the dashboard's date range, in long format.

    Distinct counts, thresholds and top pages cannot be filtered by date after aggregation, so the
    range is applied to the input shards and the reports are computed from those.
    """
    events = read_events(spark, data_dir, ShardRange.ending(as_of, days))
    return unpivot_reports(build_all_reports(events, settings))


def register_reporting_views(
    spark: SparkSession,
    data_dir: str,
    shards: ShardRange = REPORTING_PERIOD,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Register the four reporting views for SQL users and return a summary row for each.

    The views are refreshed whenever this application writes shards to the event store.
    """
    EventStore(spark, table_path(data_dir, "web_events")).follow(
        lambda: create_views(
            build_all_reports(read_events(spark, data_dir, shards), settings)
        )
    )

    def build_summary_query(name: str) -> str:
        columns = spark.table(f"v_{name}").columns
        engaged_expr = (
            "coalesce(sum(engaged_sessions), 0)"
            if "engaged_sessions" in columns
            else "NULL"
        )
        return f"""
            SELECT 'v_{name}' AS view_name,
                   '{",".join(columns)}' AS column_names,
                   count(*) AS row_count,
                   coalesce(sum({REPORTS[name].sessions_column}), 0) AS sessions,
                   bigint({engaged_expr}) AS engaged_sessions
            FROM v_{name}
        """

    return spark.sql("UNION ALL".join(map(build_summary_query, REPORTS)))
