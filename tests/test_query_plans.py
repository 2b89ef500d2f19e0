"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from readtrail.catalog import jobs
from readtrail.plans.landing import LandingZone
from readtrail.sources.shards import EventStore
from readtrail.sources.stored import StoredTable
from readtrail.sources.tables import read_events
from readtrail.streaming.ingest import EventDeduplicator
from tests.support.compare import assert_same_rows, run_sql_definition

REPORTS = ("sessions_daily", "content_performance", "event_funnel", "traffic_source")

# Jobs that return a single lazy plan, with no intermediate materialization.
ONE_PASS_JOBS = (
    *REPORTS,
    "audience_cube",
    "campaign_performance",
    "categories_by_rules",
    "category_performance",
    "channel_anomalies",
    "channels_by_rules",
    "configured_funnels",
    "funnel_by_segment",
    "landing_and_exit_pages",
    "ordered_cme_funnel",
    "paths_to_module_start",
    "recover_session_ids",
    "rolling_active_users",
    "sessions_forecast",
    "shard_quality_audit",
    "weekly_cohort_retention",
    "weekly_top_pages",
)


@pytest.fixture(scope="module")
def landed(spark, messy_site, tmp_path_factory) -> str:
    landing_dir = str(tmp_path_factory.mktemp("landed"))
    LandingZone(spark, landing_dir).store.land(read_events(spark, messy_site))
    return landing_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_events_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, messy_site, plan_of, job
):
    plan = plan_of(jobs()[job](spark, messy_site))
    assert len(re.findall(r"^Location: .*web_events", plan, re.MULTILINE)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(parse_plan_operators(plan))
    )


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_events_are_aggregated_before_first_shuffle(spark, messy_site, plan_of, job):
    _, _, plan_after_scan = plan_of(jobs()[job](spark, messy_site)).partition(
        "web_events"
    )
    operators = parse_plan_operators(plan_after_scan)
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_only_full_row_comparison_reads_all_param_value_fields(
    spark, messy_site, plan_of, job
):
    reads_all_fields = "double_value" in plan_of(jobs()[job](spark, messy_site))
    assert reads_all_fields == (job == "shard_quality_audit")


@pytest.mark.parametrize("job", REPORTS)
def test_reports_prune_partitions_and_columns(spark, landed, plan_of, job):
    plan = plan_of(jobs()[job](spark, landed))
    assert re.search(r"PartitionFilters: .*>= 20201101.*<= 20210131", plan)
    (read_schema,) = re.findall(r"^ReadSchema: (.*)", plan, re.MULTILINE)
    assert not re.search(
        "float_value|double_value|geo|device|event_timestamp", read_schema
    )
    assert ("string_value" in read_schema) == (job == "content_performance")


@pytest.mark.parametrize("job", ["content_performance", "event_funnel"])
def test_event_name_filter_is_pushed_down(spark, landed, plan_of, job):
    assert re.search(
        r"PushedFilters: .*In\(event_name", plan_of(jobs()[job](spark, landed))
    )


def test_top_pages_limit_is_applied_before_shuffle(spark, landed, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        jobs()["content_performance"](spark, landed)
    )
    assert "5, Partial" in plan_of(jobs()["weekly_top_pages"](spark, landed))


def test_flattening_avoids_shuffles_and_higher_order_functions(spark, landed, plan_of):
    assert not re.search(
        "Exchange|lambda", plan_of(jobs()["flatten_events"](spark, landed))
    )


@pytest.mark.parametrize(("day", "files"), [("id DIV 50", 8), ("id % 4", 4)])
def test_landing_shuffles_only_when_input_partitions_mix_days(
    spark, tmp_path, day, files
):
    events_df = spark.range(200, numPartitions=8).selectExpr(
        "'scroll' AS event_name",
        "id AS event_timestamp",
        f"string(20210101 + {day}) AS shard_date",
    )
    store = EventStore(spark, str(tmp_path))
    store.land(events_df)
    assert (store.read().count(), len(store.read().inputFiles())) == (200, files)


@pytest.mark.parametrize(
    "job", ["suspected_robots", "page_transitions", "site_search_outcomes"]
)
def test_jobs_with_materialized_steps_scan_events_once(
    spark, messy_site, plan_of, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(jobs()[job](spark, messy_site)))
    assert (
        len(re.findall(r"^Location: .*web_events", "".join(plans), re.MULTILINE)) == 1
    )
    operators = parse_plan_operators(plans[0])
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert "double_value" not in plans[0]


@pytest.mark.parametrize("log", ["messy_site", "empty_site"])
def test_live_metrics_skip_global_sort_while_views_stay_sorted(
    spark, request, plan_of, monkeypatch, log
):
    data_dir = request.getfixturevalue(log)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    metrics_df = jobs()["live_reporting_views"](spark, data_dir)
    assert plans and "rangepartitioning" not in "".join(plans)
    assert_same_rows(metrics_df, run_sql_definition(data_dir, "live_reporting_views"))
    dates = [row.date for row in spark.table("v_sessions_daily").collect() if row.date]
    assert dates == sorted(dates)


def test_deduplication_shuffles_full_rows_once(
    spark, messy_site, plan_of, monkeypatch, tmp_path
):
    plans = []
    monkeypatch.setattr(
        StoredTable, "_write", lambda _, df, mode: plans.append(plan_of(df))
    )
    jobs()["deduplicate_events"](spark, messy_site)
    deduplicator = EventDeduplicator(read_events(spark, messy_site), str(tmp_path))
    deduplicator.apply(deduplicator.prepared, 0)

    full_row_shuffle_pattern = r"^\(\d+\) Exchange\nInput .*event_params"
    assert [
        len(re.findall(full_row_shuffle_pattern, plan, re.MULTILINE)) for plan in plans
    ] == [1, 1]
