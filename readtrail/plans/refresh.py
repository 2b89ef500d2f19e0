"""Incremental refresh of the stored daily report after re-exports, without a full log rescan."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.functions.dates import is_in_dates
from readtrail.reports.sessions import (
    sum_session_day_metrics,
    summarise_days,
    aggregate_session_days,
)
from readtrail.sources.journal import Journal
from readtrail.sources.shards import filter_by_deliveries, get_latest_export_times
from readtrail.sources.stored import StoredTable, collect_distinct_values
from readtrail.sources.tables import (
    REPORTING_PERIOD,
    ShardRange,
    in_shards,
    read_events,
    read_table,
    get_shard_versions,
)
from readtrail.sources.workspace import materialise, resolve_output_folder

_JOURNAL_STEP = "refresh"

_TOTALS_SCHEMA = """
    date date, session_id bigint, user_pseudo_id string, engagement_ms bigint,
    pdf_downloads bigint, cme_completions bigint, cme_starts bigint, shard_date string
"""
_REPORT_SCHEMA = """
    date date, sessions bigint, engaged_sessions bigint, engagement_rate_pct double,
    avg_engagement_seconds double, pdf_downloads bigint, cme_completions bigint, cme_starts bigint,
    cme_completion_rate_pct double, row_state string
"""


def _summarise_partial_totals(totals: DataFrame) -> DataFrame:
    return summarise_days(sum_session_day_metrics(totals))


def _merge_report_revisions(
    stored_df: DataFrame, updates_df: DataFrame, dates: Collection
) -> DataFrame:
    """Replace the stored rows for ``dates`` with ``updates_df``, and set each ``row_state``."""
    previous_df = stored_df.select(F.struct(*updates_df.columns).alias("earlier"))
    row_state_expr = f"""
        CASE WHEN earlier IS NULL THEN 'inserted'
             WHEN earlier = struct({", ".join(updates_df.columns)}) THEN 'unchanged'
             ELSE 'updated' END
    """
    joined_df = updates_df.join(previous_df, F.expr("date <=> earlier.date"), "left")
    return joined_df.selectExpr(
        *updates_df.columns, f"{row_state_expr} AS row_state"
    ).union(
        stored_df.filter(~is_in_dates("date", dates)).selectExpr(
            *updates_df.columns, "'unchanged'"
        )
    )


class StoredDailyReport:
    """The ``sessions_daily`` table and its per-shard partial aggregates in ``session_days``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.report = StoredTable(spark, f"{folder}/sessions_daily", _REPORT_SCHEMA)
        self.totals = StoredTable(
            spark, f"{folder}/session_days", _TOTALS_SCHEMA, ["shard_date"], ["date"]
        )

    def build(self, events: DataFrame) -> None:
        """Compute the report in full, replacing any earlier version."""
        self.totals.overwrite(aggregate_session_days(events, "shard_date"))
        report = _summarise_partial_totals(self.totals.read()).selectExpr(
            "*", "'unchanged' AS row_state"
        )
        self.report.rewrite(lambda _: report)

    def refresh(self, new_events: DataFrame) -> None:
        """Update the report incrementally from complete new or replacement shards.

        Late-arriving rows mean that one shard can affect several dates. Every date in the old or
        new version of a shard is recomputed from all shards that contribute to it. The old totals
        are replaced last, so retrying an interrupted refresh finds the same affected dates.
        """
        shards = collect_distinct_values(new_events, "shard_date")
        new_totals = materialise(aggregate_session_days(new_events, "shard_date"))
        stored_totals = self.totals.read()
        is_replaced = in_shards(shards)
        affected_dates = collect_distinct_values(
            stored_totals.filter(is_replaced).unionByName(new_totals), "date"
        )
        merged_totals = stored_totals.filter(~is_replaced).unionByName(new_totals)
        updates_df = _summarise_partial_totals(
            merged_totals.filter(is_in_dates("date", affected_dates))
        )
        self.report.rewrite(
            lambda report: _merge_report_revisions(report, updates_df, affected_dates)
        )
        self.totals.replace_partitions(new_totals, covering=shards)

    def read(self) -> DataFrame:
        return self.report.read()


def refresh_sessions_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: ShardRange = REPORTING_PERIOD,
) -> DataFrame:
    """Store the daily report, then upsert only the dates affected by re-exported shards.

    ``row_state`` shows whether the latest refresh inserted or updated a date or left it unchanged.
    A date with no remaining sessions is deleted. Reruns on the same ``output_dir`` process only new
    or changed shards, and keep earlier corrections until a later re-export replaces them.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    report = StoredDailyReport(spark, folder)
    journal = Journal(spark, f"{folder}/journal")
    events = read_events(spark, data_dir, shards)
    export_versions = get_shard_versions(spark, data_dir, "web_events")
    base_versions = {
        day: version for day, version in export_versions.items() if day in shards
    }
    if not journal.finished(_JOURNAL_STEP):
        journal.run(_JOURNAL_STEP, base_versions, lambda _: report.build(events))
    stored_versions = journal.finished(_JOURNAL_STEP)
    if not all(day in shards for day in stored_versions):
        raise ValueError(
            "the stored report covers shards outside this range; use a new output_dir"
        )

    # A corrected day's version is its re-export timestamp.
    reexports = shards.select(read_table(spark, data_dir, "reexported_events"))
    reexport_times = {
        day: version
        for day, version in stored_versions.items()
        if isinstance(version, int)
    }
    for day, exported_at in get_latest_export_times(reexports).items():
        reexport_times[day] = max(exported_at, reexport_times.get(day, exported_at))

    def refresh_shards(days: list[str]) -> None:
        pending_reexports = {
            day: reexport_times[day] for day in days if day in reexport_times
        }
        reexported_events = filter_by_deliveries(reexports, pending_reexports)
        original_events = events.filter(in_shards(days - reexport_times.keys()))
        report.refresh(
            original_events.unionByName(reexported_events.drop("exported_at"))
        )

    journal.run(_JOURNAL_STEP, base_versions | reexport_times, refresh_shards)
    return report.read()
