"""Tests that incremental jobs are idempotent and recover from interrupted runs."""

from datetime import date
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest

from readtrail.analysis.sketches import approx_reach_by_range
from readtrail.catalog import jobs
from readtrail.plans.daily_run import daily_reporting_run
from readtrail.plans.landing import (
    LandingZone,
    land_daily_shards,
    replace_reexported_shards,
)
from readtrail.plans.profiles import ProfileStore, merge_user_profiles
from readtrail.plans.publishing import (
    ReportPublisher,
    publish_dashboard,
    publish_reports,
)
from readtrail.plans.refresh import StoredDailyReport, refresh_sessions_daily
from readtrail.plans.retention import expire_ids
from readtrail.reports.content import content_performance
from readtrail.reports.suite import ReportSettings
from readtrail.sources.journal import Journal
from readtrail.sources.shards import EventStore
from readtrail.sources.tables import read_events
from tests.support.compare import assert_same_rows, run_sql_definition, to_tuples
from tests.support.failures import stopped_after, stopped_before_marking
from tests.support.tables import (
    PADDING_BYTES,
    as_json,
    make_padding_params,
    event,
    export_lines,
    make_df,
    reexport,
    write_rows,
)
from tests.support.task_sizes import measure_shuffle_bytes


def test_daily_run_resumes_after_failure_in_each_step(spark, messy_site, tmp_path):
    steps = [
        (EventStore, "land"),
        (EventStore, "apply_reexports"),
        (LandingZone, "ingest"),
        (ReportPublisher, "publish"),
    ]
    for step in steps:
        with stopped_after(*step):
            daily_reporting_run(spark, messy_site, str(tmp_path))
    metrics_df = daily_reporting_run(spark, messy_site, str(tmp_path))
    assert_same_rows(metrics_df, run_sql_definition(messy_site, "daily_reporting_run"))


def test_daily_run_lands_only_changed_days(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def write_export(day: str, num_sessions: int) -> None:
        events = [
            event(session=session_id, day=day) for session_id in range(num_sessions)
        ]
        write_rows(data_dir / f"events_{day}" / "part.parquet", "web_events", events)

    def run_job(reexports: list[dict]) -> list[int]:
        write_rows(
            data_dir / "reexported_events.parquet", "reexported_events", reexports
        )
        metrics_df = daily_reporting_run(spark, str(data_dir), str(output_dir), days=3)
        daily_df = metrics_df.filter(
            "report = 'sessions_daily' AND metric = 'sessions'"
        ).orderBy("item")
        return [row.metric_value for row in daily_df.collect()]

    lines = export_lines([as_json(event(day="20210103"))], "20210103")
    write_rows(data_dir / "export_lines.parquet", "export_lines", lines)
    write_export("20210101", 5)
    write_export("20210102", 5)
    assert run_job(reexport([event(day="20210102")])) == [5, 1, 1]
    first_day_files = set(output_dir.glob("*/shard_date=20210101/*"))

    # Regular exports must not overwrite shards loaded from export lines or from a re-export,
    # even if that re-export is no longer in the input.
    for day in ("20210102", "20210103", "20210104"):
        write_export(day, 7)
    assert run_job([]) == [1, 1, 7]
    assert first_day_files and first_day_files == set(
        output_dir.glob("*/shard_date=20210101/*")
    )
    assert spark.table("v_sessions_daily").count() == 3


@pytest.mark.parametrize("job", ["daily_reporting_run", "stream_deduplicate_events"])
def test_landed_store_is_valid_input_for_other_jobs(spark, messy_site, tmp_path, job):
    copytree(messy_site, tmp_path, ignore=ignore_patterns("web_*"), dirs_exist_ok=True)
    land_daily_shards(spark, messy_site, str(tmp_path))
    assert_same_rows(
        jobs()[job](spark, str(tmp_path)), run_sql_definition(messy_site, job)
    )


def test_daily_run_works_without_reexports_or_export_lines(spark, tmp_path):
    write_rows(tmp_path / "web_events.parquet", "web_events", [event()])
    metrics_df = daily_reporting_run(spark, str(tmp_path))
    assert ("sessions_daily", "2021-01-15", None, "sessions", 1.0) in to_tuples(
        metrics_df
    )


def test_daily_run_rejects_same_input_and_output_dir(spark, site):
    data_dir = site([event()])
    with pytest.raises(ValueError, match="must differ"):
        daily_reporting_run(spark, data_dir, f"file:{data_dir}/")


def test_journal_processes_new_changed_or_unfinished_keys(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))

    def run_step(**versions: str) -> str:
        processed_keys = []
        journal.run("step", versions, processed_keys.extend)
        return "".join(processed_keys)

    assert run_step(a="1", b="1") == "ab"
    assert run_step(a="1", b="1") == ""
    assert run_step(a="1", b="2", c="1") == "bc"
    with pytest.raises(ZeroDivisionError):
        journal.run("step", {"a": "2"}, lambda _: 1 / 0)
    assert run_step(a="1", b="2", c="1") == "a"


def test_publish_overwrites_reports_and_preserves_schema_when_empty(
    spark, messy_site, empty_site, tmp_path
):
    publish_reports(spark, messy_site, str(tmp_path))
    publish_reports(spark, empty_site, str(tmp_path))
    published_df = spark.read.parquet(str(tmp_path / "reports" / "content_performance"))
    assert published_df.isEmpty()
    assert published_df.dtypes == content_performance(spark, messy_site).dtypes


def test_published_charts_match_sql_definitions(spark, messy_site, tmp_path):
    for chart, _ in publish_dashboard(spark, messy_site, str(tmp_path)).collect():
        chart_table = pq.read_table(tmp_path / "charts" / chart)
        assert_same_rows(chart_table, run_sql_definition(messy_site, chart))


def test_failed_report_leaves_all_published_reports_unchanged(spark, tmp_path):
    ReportPublisher(
        spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(1)}
    ).publish()
    failing_df = spark.range(1).selectExpr("bigint(raise_error('unreadable')) AS id")
    publisher = ReportPublisher(
        spark, str(tmp_path), {"a": spark.range(5), "b": failing_df}
    )
    with pytest.raises(Exception, match="unreadable"):
        publisher.publish()
    assert [df.count() for df in publisher.read().values()] == [1, 1]


def session(session_id: int | None, day: int, shard: int) -> dict:
    return event(session=session_id, day=f"2021010{day}", shard_date=f"2021010{shard}")


def sessions_by_day(report: StoredDailyReport) -> dict[int, tuple]:
    return {
        row.date.day: (row.sessions, row.row_state) for row in report.read().collect()
    }


def test_refresh_recomputes_only_dates_in_replaced_shards(spark, site, tmp_path):
    events = [
        session(0, 1, 1),
        session(1, 2, 2),
        session(2, 2, 4),
        session(3, 3, 4),
        session(4, 4, 4),
    ]
    new_shard_df = read_events(spark, site([session(4, 4, 4), session(5, 5, 4)]))
    report = StoredDailyReport(spark, str(tmp_path))
    report.build(read_events(spark, site(events)))
    # Delete the first day's totals so that recomputing it would drop it from the report.
    report.totals.replace_partitions(report.totals.read([]), covering=["20210101"])

    expected_states = {1: "unchanged", 2: "updated", 4: "unchanged", 5: "inserted"}
    report.refresh(new_shard_df)
    assert sessions_by_day(report) == {
        day: (1, state) for day, state in expected_states.items()
    }
    report.refresh(new_shard_df)
    assert sessions_by_day(report) == dict.fromkeys(expected_states, (1, "unchanged"))


def test_refreshes_are_cumulative_after_interruption(spark, site, tmp_path):
    report = StoredDailyReport(spark, str(tmp_path))
    report.build(read_events(spark, site([session(1, 1, 1), session(2, 1, 2)])))
    sessionless_shard_df = read_events(spark, site([session(None, 2, 2)]))
    with stopped_before_marking("done/1"):
        report.refresh(sessionless_shard_df)
    report.refresh(sessionless_shard_df)
    report.refresh(read_events(spark, site([session(3, 1, 3)])))
    assert sessions_by_day(report) == {1: (2, "updated")}


def test_profile_merge_resumes_without_double_counting(spark, messy_site, tmp_path):
    for marker in ("done/0", "done/1", "done/3"):
        with stopped_before_marking(marker):
            merge_user_profiles(spark, messy_site, str(tmp_path))
    profiles_df = merge_user_profiles(spark, messy_site, str(tmp_path))
    assert_same_rows(profiles_df, run_sql_definition(messy_site, "merge_user_profiles"))


def test_interrupted_batch_completes_before_overlapping_batch(spark, site, tmp_path):
    days = ["20210101", "20210102", "20210103"]
    events_df = read_events(spark, site([event(day=day) for day in days]))
    store = ProfileStore(spark, str(tmp_path))
    store.apply(events_df, days[:1])
    with stopped_before_marking("done/1"):
        store.apply(events_df, days[:2])
    store.apply(events_df.filter(f"shard_date != '{days[0]}'"), days)
    assert store.batches() == [[day] for day in days]
    assert to_tuples(store.read().select("events", "sessions")) == [(3, 1)]


class ExportFolder:
    """Test input directory with one export per day and a re-export table that is overwritten."""

    def __init__(self, base_dir) -> None:
        self._data = base_dir / "data"
        self._output = base_dir / "output"
        self.folders = str(self._data), str(self._output)

    @staticmethod
    def sessions(day: int, count: int) -> list[dict]:
        return [
            event(session=session_id, day=f"2021010{day}", url="/a")
            for session_id in range(count)
        ]

    def export(self, day: int, count: int) -> None:
        path = (
            self._data
            / "web_events.parquet"
            / f"shard_date=2021010{day}"
            / "part.parquet"
        )
        write_rows(path, "web_events", self.sessions(day, count))

    def reexport(self, day: int, count: int, hour: int) -> None:
        rows = reexport(self.sessions(day, count), hour)
        write_rows(self._data / "reexported_events.parquet", "reexported_events", rows)

    def stored_files(self, day: int) -> set:
        paths = set(self._output.glob(f"*/shard_date=2021010{day}/*"))
        assert paths
        return paths


@pytest.mark.parametrize("job", [refresh_sessions_daily, replace_reexported_shards])
def test_rerun_preserves_earlier_corrections_and_unaffected_files(spark, tmp_path, job):
    exports = ExportFolder(tmp_path)

    def reexport_and_run(day: int, count: int, hour: int) -> list[int]:
        exports.reexport(day, count, hour)
        return [row.sessions for row in sorted(job(spark, *exports.folders).collect())]

    for day in (1, 2, 3):
        exports.export(day, 1)
    assert reexport_and_run(day=1, count=5, hour=2) == [5, 1, 1]
    unaffected_files = [exports.stored_files(day) for day in (1, 3)]
    exports.export(4, 2)
    assert reexport_and_run(day=2, count=7, hour=2) == [5, 7, 1, 2]
    assert reexport_and_run(day=1, count=9, hour=1) == [5, 7, 1, 2]
    assert unaffected_files == [exports.stored_files(day) for day in (1, 3)]


def test_reach_builds_sketches_only_for_new_and_changed_shards(spark, tmp_path):
    exports = ExportFolder(tmp_path)

    def count_page_views(days: int) -> int:
        reach_df = approx_reach_by_range(
            spark, *exports.folders, date(2021, 1, 3), [days]
        )
        return reach_df.first().page_views

    exports.export(1, 1)
    exports.export(2, 2)
    assert count_page_views(3) == 3
    sketch_files = [exports.stored_files(day) for day in (1, 2)]
    assert count_page_views(2) == 2 and sketch_files == [
        exports.stored_files(day) for day in (1, 2)
    ]
    exports.export(2, 4)
    exports.export(3, 8)
    assert count_page_views(3) == 13 and sketch_files[0] == exports.stored_files(1)


def test_changed_settings_propagate_to_views_reports_and_charts(spark, site, tmp_path):
    data_dir = site([event(url="/cme/a", ms=20_000)])

    def run_job(category: str) -> list[tuple]:
        taxonomy_df = make_df(
            spark, [("/cme/a", category)], "page_path string, content_category string"
        )
        settings = ReportSettings(taxonomy_df, min_page_sessions=1)
        daily_reporting_run(spark, data_dir, str(tmp_path), settings=settings)
        assert spark.table("v_content_performance").first().content_category == category
        return to_tuples(pq.read_table(tmp_path / "charts" / "engagement_by_category"))

    assert run_job("Courses") == [("Courses", 1)]
    assert run_job("Lessons") == [("Lessons", 1)]


def test_expiry_rewrites_only_shards_with_expired_ids_and_resumes(
    spark, site, tmp_path
):
    visitors = [
        (1, "gone", "a"),
        (1, "", "kept"),
        (2, "a", None),
        (3, "b", "b"),
        (4, "a", "kept"),
        (5, None, ""),
    ]
    store = EventStore(spark, str(tmp_path / "store"))
    events = [
        event(user=user, user_id=user_id, day=f"2021010{day}")
        for day, user, user_id in visitors
    ]
    store.land(read_events(spark, site(events)))

    def list_shard_files(days: str) -> set:
        return set(tmp_path.glob(f"store/shard_date=2021010[{days}]/*"))

    unaffected_files = list_shard_files("245")
    expired_files = list_shard_files("13")
    for marker in ("staged/0", "done/0"):
        with stopped_before_marking(marker):
            expire_ids(store, retention_days=2)
    expire_ids(store, retention_days=2)

    expected = [
        (None, None),
        (None, "kept"),
        ("a", None),
        (None, None),
        ("a", "kept"),
        (None, ""),
    ]
    assert_same_rows(store.read().select("user_pseudo_id", "user_id"), expected)
    assert (
        list_shard_files("245") == unaffected_files
        and not list_shard_files("13") & expired_files
    )
    all_files = list_shard_files("12345")
    expire_ids(store, retention_days=2)
    assert list_shard_files("12345") == all_files


def test_expiry_shuffles_full_rows_once(spark, site, event_log_dir, tmp_path):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    old_events = [
        event(user=f"u{n}", user_id=f"m{n}", params=make_padding_params(n))
        for n in range(500)
    ]
    store = EventStore(spark_session, str(tmp_path))
    store.land(
        read_events(
            spark_session,
            site([*old_events, event(user="u1", user_id="m2", day="20210601")]),
        )
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark_session, event_log_dir, lambda: expire_ids(store)
    )
    assert 0 < shuffle_bytes < 1.5 * len(old_events) * PADDING_BYTES
    expected = [("u1", "m2"), ("u1", None), (None, "m2"), *[(None, None)] * 498]
    assert_same_rows(store.read().select("user_pseudo_id", "user_id"), expected)


def test_expiry_clears_ids_in_every_salt_bucket_of_large_shard(
    spark, site, monkeypatch, tmp_path
):
    monkeypatch.setattr("readtrail.plans.retention.EVENTS_PER_LANE", 2000)
    old_events = [
        event(user="gone", user_id="kept"),
        event(user="kept", user_id="gone"),
    ] * 5000
    recent_event = event(user="kept", user_id="kept", day="20210601")
    store = EventStore(spark, str(tmp_path))
    store.land(read_events(spark, site([*old_events, recent_event])))
    expire_ids(store)

    expected = [(None, "kept", 5000), ("kept", None, 5000), ("kept", "kept", 1)]
    assert_same_rows(
        store.read().groupBy("user_pseudo_id", "user_id").count(), expected
    )


def test_landing_skips_shuffle_when_each_day_fills_a_file(
    spark, event_log_dir, tmp_path
):
    events_df = spark.range(80_000, numPartitions=2).selectExpr(
        "'scroll' AS event_name",
        "id AS event_timestamp",
        "string(20210101 + id DIV 10000) AS shard_date",
    )
    store = EventStore(spark, str(tmp_path))
    assert (
        measure_shuffle_bytes(spark, event_log_dir, lambda: store.land(events_df))
        < 10_000
    )
    assert (store.read().count(), len(store.read().inputFiles())) == (80_000, 8)
