"""Publishing of the dashboard's tables to ``reports`` and ``charts`` under ``output_dir``."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from readtrail.reports.dashboard import build_all_charts
from readtrail.reports.suite import (
    REPORTS,
    ReportSettings,
    build_all_reports,
    unpivot_reports,
)
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import REPORTING_PERIOD, ShardRange, read_events
from readtrail.sources.workspace import materialise, resolve_output_folder, release


class ReportPublisher:
    """Publishes a set of reports to one folder, each as a table named after the report."""

    def __init__(
        self, spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
    ) -> None:
        self._spark = spark
        self._reports = reports
        self._tables = {
            name: StoredTable(spark, f"{folder}/{name}", df.schema)
            for name, df in reports.items()
        }

    def publish(self) -> None:
        """Compute the reports concurrently, and overwrite the tables only once all have succeeded.

        Readers see the previous data while the event log is scanned; a failed scan changes nothing.
        """
        with_spark_properties = inheritable_thread_target(self._spark)
        with ThreadPoolExecutor(len(self._reports)) as pool:
            materialised_reports = list(
                pool.map(with_spark_properties(materialise), self._reports.values())
            )
            list(
                pool.map(
                    with_spark_properties(StoredTable.overwrite),
                    self._tables.values(),
                    materialised_reports,
                )
            )
        release(*materialised_reports)

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self._tables.items()}


def build_chart_publisher(
    spark: SparkSession, folder: str, as_of: date
) -> ReportPublisher:
    """Build a publisher for all charts from the reports in ``folder``, without reading events."""
    reports = {name: spark.read.parquet(f"{folder}/reports/{name}") for name in REPORTS}
    return ReportPublisher(spark, f"{folder}/charts", build_all_charts(reports, as_of))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: ShardRange = REPORTING_PERIOD,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish each of the four reports as its own table, and return their unpivoted metrics."""
    folder = resolve_output_folder(spark, output_dir, "reports")
    reports = build_all_reports(read_events(spark, data_dir, shards), settings)
    publisher = ReportPublisher(spark, f"{folder}/reports", reports)
    publisher.publish()
    return unpivot_reports(publisher.read())


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: ShardRange = REPORTING_PERIOD,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish the reports and the chart tables derived from them; return each chart's row count.

    Running the chart jobs individually would rescan the event log for each one.
    """
    folder = resolve_output_folder(spark, output_dir, "dashboard")
    publish_reports(spark, data_dir, folder, shards, settings)
    chart_publisher = build_chart_publisher(
        spark, folder, as_of=date.fromisoformat(shards.last)
    )
    chart_publisher.publish()
    row_counts = (
        df.selectExpr(f"'{name}' AS chart", "count(*) AS row_count")
        for name, df in chart_publisher.read().items()
    )
    return reduce(DataFrame.union, row_counts)
