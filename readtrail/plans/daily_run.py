"""The nightly pipeline, from source ingestion to the dashboard's data sources."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readtrail.plans.landing import LandingZone, resolve_landing_folder
from readtrail.plans.publishing import ReportPublisher, build_chart_publisher
from readtrail.reports.suite import (
    DEFAULT_DAYS,
    ReportSettings,
    build_all_reports,
    unpivot_reports,
    create_views,
    unpivot_labelled_tables,
)
from readtrail.sources.tables import (
    REPORTING_DAY,
    ShardRange,
    read_table,
    read_taxonomy,
)

# Charts that compute their own metrics rather than reshaping a report's rows.
SUMMARY_CHARTS = (
    "overview_scorecards",
    "overall_completion_rate",
    "engagement_by_category",
    "channel_share",
)


def _run_pending_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    days: int,
    settings: ReportSettings,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Run any pending landing and publishing steps, and return the published reports and charts."""
    folder = resolve_landing_folder(spark, data_dir, output_dir)
    zone = LandingZone(spark, folder)
    versions = zone.catch_up(data_dir)

    def get_latest_date() -> date:
        return max(map(date.fromisoformat, zone.store.shards()), default=REPORTING_DAY)

    def build_current_reports() -> dict[str, DataFrame]:
        return build_all_reports(
            zone.store.read(ShardRange.ending(get_latest_date(), days)), settings
        )

    zone.store.follow(lambda: create_views(build_current_reports()))
    report_range = ShardRange.ending(get_latest_date(), days)
    shard_versions = [
        f"{day}{versions.get(day)}"
        for day in zone.store.shards()
        if day in report_range
    ]
    input_version = " ".join([*shard_versions, settings.version()])
    report_publisher = ReportPublisher(
        spark, f"{folder}/reports", build_current_reports()
    )
    zone.journal.run(
        "publish", {"reports": input_version}, lambda _: report_publisher.publish()
    )
    chart_publisher = build_chart_publisher(spark, folder, get_latest_date())
    zone.journal.run(
        "publish", {"charts": input_version}, lambda _: chart_publisher.publish()
    )
    return report_publisher.read(), chart_publisher.read()


def daily_reporting_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Land history, re-exports and new lines, then publish reports and charts for recent days.

    Also creates the four views, and returns all report metrics. Reruns on the same ``output_dir``
    are incremental: only shards that are incomplete or whose files have changed are landed, so
    adding a day copies only that day's data.
    """
    reports, _ = _run_pending_steps(spark, data_dir, output_dir, days, settings)
    return unpivot_reports(reports)


def site_dashboard_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
    settings: ReportSettings = ReportSettings(min_source_sessions=5),
) -> DataFrame:
    """Run the nightly pipeline with the site's own taxonomy, channel rules and thresholds.

    Both tables are read from ``data_dir`` unless ``settings`` provides them. Returns the metrics of
    the published reports and summary charts, each labelled with its category or channel.
    """
    site_settings = replace(
        settings,
        taxonomy=settings.taxonomy or read_taxonomy(spark, data_dir),
        channel_rules=settings.channel_rules
        or read_table(spark, data_dir, "channel_rules"),
    )
    reports, charts = _run_pending_steps(
        spark, data_dir, output_dir, days, site_settings
    )
    return unpivot_labelled_tables(
        reports | {name: charts[name] for name in SUMMARY_CHARTS}
    )
