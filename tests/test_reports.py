"""Tests for the standard reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from readtrail.plans.landing import LandingZone
from readtrail.reports import dashboard
from readtrail.reports.content import content_performance
from readtrail.reports.funnel import Stage, event_funnel, build_funnel_report
from readtrail.reports.sessions import sessions_daily
from readtrail.reports.suite import register_reporting_views, reports_for_date_range
from readtrail.reports.traffic import traffic_source
from readtrail.sources.tables import ShardRange, read_events
from tests.support.compare import to_tuples
from tests.support.tables import event, write_tables

FIRST, SECOND = "20240101", "20240102"
TWO_DAYS = ShardRange(FIRST, SECOND)
MODULE = "https://h/cme/a"
ARTICLE = "https://h/news/journal/b"

EXAMPLE_LOG = [
    # A typical session with 10,001 ms of engagement that completes a module.
    event("session_start", "u1", 1, day=FIRST, origin=("search", "organic")),
    event("page_view", "u1", 1, day=FIRST, ms=6000, url=f"{MODULE}?x=1"),
    event("scroll", "u1", 1, day=FIRST, ms=4001, url=f"{MODULE}/"),
    event("add_to_cart", "u1", 1, day=FIRST, url=MODULE),
    event("purchase", "u1", 1, day=FIRST, url=MODULE),
    # A session with duplicate start events, exactly 10,000 ms of engagement before midnight
    # and a completion after midnight.
    event("session_start", "u2", 2, day=FIRST, origin=("letter", "email")),
    event("session_start", "u2", 2, day=FIRST, origin=("letter", "email")),
    event("page_view", "u2", 2, day=FIRST, ms=10000, url="https://h/cme/"),
    event("purchase", "u2", 2, day=SECOND, ms=2000, url=MODULE),
    # Two users who share a session ID and exceed the engagement threshold only when combined.
    event("session_start", "u3", 3, day=SECOND, origin=("(direct)", "(none)")),
    event("begin_checkout", "u3", 3, day=SECOND, ms=7000, url=ARTICLE),
    event("begin_checkout", "u3", 3, day=SECOND, url=ARTICLE),
    event("page_view", "u4", 3, day=SECOND, ms=6000, url=ARTICLE),
    # Edge cases: no session ID; no parameters; no engagement time or start event; out of range.
    event("page_view", "u5", None, day=SECOND, ms=50000, url=MODULE),
    event("purchase", "u6", None, day=SECOND),
    event("page_view", "u7", 4, day=SECOND, url=MODULE),
    event("page_view", "u8", 5, day="20240103", ms=20000, url=MODULE),
]


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), web_events=EXAMPLE_LOG)


def test_daily_report(spark, worked):
    assert to_tuples(sessions_daily(spark, worked, TWO_DAYS)) == [
        (date(2024, 1, 1), 2, 1, 50.0, 10.0, 0, 1, 1, 100.0),
        (date(2024, 1, 2), 3, 0, 0.0, 5.0, 2, 1, 0, None),
    ]


def test_content_report(spark, worked):
    assert to_tuples(content_performance(spark, worked, TWO_DAYS, min_sessions=1)) == [
        (MODULE, "CME Module", 2, 2, 1, 50.0, 10.0, 50.0, 0),
        (ARTICLE, "Clinical Journal", 1, 1, 1, 100.0, 13.0, 0.0, 1),
        ("https://h/cme", "Other", 1, 1, 0, 0.0, 10.0, 0.0, 0),
    ]


def test_funnel_report(spark, worked):
    assert to_tuples(event_funnel(spark, worked, TWO_DAYS)) == [
        (1, "Stage 1: Content view", 5, 4, None, 100.0),
        (2, "Stage 2: CME module start", 1, 1, 75.0, 25.0),
        (3, "Stage 3: CME module complete", 2, 2, -100.0, 50.0),
    ]


def test_traffic_report(spark, worked):
    assert to_tuples(traffic_source(spark, worked, TWO_DAYS, min_sessions=1)) == [
        ("(direct)", "(none)", "Direct", 1, 1, 100.0, 13.0, 0, 0, None),
        ("letter", "email", "Email", 1, 1, 100.0, 12.0, 2, 0, None),
        ("search", "organic", "Organic Search", 1, 1, 100.0, 10.0, 1, 1, 100.0),
    ]


def test_scorecards_aggregate_report_rows(spark, worked):
    daily_df = sessions_daily(spark, worked, TWO_DAYS)
    assert to_tuples(dashboard.build_scorecards(daily_df)) == [(5, 1, 25.0, 2)]
    assert to_tuples(dashboard.compute_completion_rate(daily_df)) == [(2, 1, 200.0)]


def test_engagement_threshold_is_configurable(spark, worked):
    report_df = sessions_daily(spark, worked, TWO_DAYS, engaged_ms=6000)
    assert [row.engaged_sessions for row in report_df.collect()] == [2, 1]


def test_funnel_accepts_custom_stages_and_keeps_empty_stages(spark, worked):
    stages = [
        Stage("Any page", "page_view"),
        Stage("Reader's journal", "page_view", "/journal/"),
        Stage("Booked", "seat_booked"),
        Stage("Done", "purchase"),
    ]
    assert to_tuples(
        build_funnel_report(read_events(spark, worked, TWO_DAYS), stages)
    ) == [
        (1, "Any page", 5, 4, None, 100.0),
        (2, "Reader's journal", 1, 1, 75.0, 25.0),
        (3, "Booked", 0, 0, 100.0, 0.0),
        (4, "Done", 2, 2, None, 50.0),
    ]


def test_min_session_thresholds_are_inclusive(spark, site):
    page_views = [
        event(session=n, url=f"/{size}") for size in (9, 10) for n in range(size)
    ]
    session_starts = [
        event("session_start", session=n, origin=(str(size), "email"))
        for size in (19, 20)
        for n in range(size)
    ]
    data_dir = site(page_views + session_starts)
    assert [
        row.page_path for row in content_performance(spark, data_dir).collect()
    ] == ["/10"]
    assert [row.source for row in traffic_source(spark, data_dir).collect()] == ["20"]


def test_limit_and_pagination_break_ties_by_page_path(spark, site):
    pages = [f"/{i:02}" for i in range(51)]
    data_dir = site(
        [event(session=n, url=page) for page in reversed(pages) for n in range(10)]
    )
    assert [
        row.page_path for row in content_performance(spark, data_dir).collect()
    ] == pages[:50]
    last_page_df = dashboard.content_table_pages(spark, data_dir, page=3, page_size=15)
    assert [row.page_path for row in last_page_df.collect()] == pages[45:50]


def test_date_range_filters_events_for_every_report(spark, worked):
    metrics_df = reports_for_date_range(spark, worked, as_of=date(2024, 1, 2), days=1)
    session_counts = dict(
        metrics_df.filter("metric = 'sessions'")
        .select("item", "metric_value")
        .collect()
    )
    assert session_counts == {
        "2024-01-02": 3,
        "Stage 1: Content view": 2,
        "Stage 2: CME module start": 0,
        "Stage 3: CME module complete": 1,
    }


def test_time_series_ends_on_given_date(spark, worked):
    series_df = dashboard.sessions_time_series(
        spark, worked, TWO_DAYS, date(2024, 1, 1), days=7
    )
    assert to_tuples(series_df) == [(date(2024, 1, 1), 2, 1)]


def test_views_reflect_new_and_replaced_shards_on_next_read(spark, site, tmp_path):
    def land_shard(day: str, num_sessions: int) -> None:
        writer_spark = spark.newSession()
        events = [event(session=n, day=day) for n in range(num_sessions)]
        LandingZone(writer_spark, str(tmp_path)).store.land(
            read_events(writer_spark, site(events))
        )

    def read_session_counts() -> list[tuple]:
        return to_tuples(spark.sql("SELECT sessions FROM v_sessions_daily"))

    land_shard("20210101", 5)
    register_reporting_views(spark, str(tmp_path))
    land_shard("20210102", 2)
    assert read_session_counts() == [(5,), (2,)]
    land_shard("20210101", 3)
    assert read_session_counts() == [(3,), (2,)]


@pytest.mark.parametrize(
    "text", ["20210230", "2021-01-01", "20210102:20210101", "1' OR '1"]
)
def test_invalid_shard_ranges_are_rejected(text):
    with pytest.raises(ValueError):
        ShardRange.parse(text)
