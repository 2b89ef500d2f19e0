"""Test job outputs against hand-computed results for a small event log."""

from datetime import date
from math import inf, nan

import pytest

from readtrail.analysis.credits import credit_transcripts
from readtrail.catalog import jobs
from readtrail.reports.dashboard import traffic_heat_table
from tests.support.compare import assert_same_rows
from tests.support.tables import entry, event, midnight_us, reexport, write_tables

A, B = "/cme/a", "/cme/b"
MONDAY = date(2021, 1, 4)
NEXT_MONDAY = date(2021, 1, 11)
FIRST_US = midnight_us("20210104")
NEXT_US = midnight_us("20210111")


@pytest.fixture(scope="module")
def worked_log(tmp_path_factory) -> str:
    """Write a small dataset in which two users share session ID 1.

    One user returns a week later. That session has no session_start event and arrives in a
    late shard.
    """
    desktop_user = {"user": "ann", "platform": "WEB", "device": {"category": "desktop"}}
    mobile_user = {"user": "bob", "platform": "IOS", "device": {"category": "mobile"}}
    first_session = {
        **desktop_user,
        "day": "20210104",
        "origin": ("letter", "email", "winter"),
    }
    mobile_session = {**mobile_user, "day": "20210104", "origin": ("search", "organic")}
    return_session = {
        **desktop_user,
        "day": "20210111",
        "shard_date": "20210112",
        "session": 2,
    }
    events = [
        event("session_start", at=1, **first_session),
        event(at=2, url=A, ms=6000, params=[entry("score", 0.5)], **first_session),
        event(
            "scroll",
            at=3,
            url=A,
            params=[entry("percent_scrolled", 50)],
            **first_session,
        ),
        event(at=4, url=B, ms=5000, params=[entry("score", 1.5)], **first_session),
        event("add_to_cart", at=5, url=B, **first_session),
        event("purchase", at=6, url=B, **first_session),
        event("session_start", at=1, **mobile_session),
        *[event(at=2, url=A, ms=2000, **mobile_session)] * 2,
        event(at=1, url=B, **return_session),
        event("scroll", at=2, url=B, **return_session),
    ]
    events = [{**row, "geo": {"country": "FR"}} for row in events]
    stages = [
        ("read", "page_view", "/b"),
        ("start", "add_to_cart", None),
        ("never", "x", None),
    ]
    columns = ("stage_id", "funnel_name", "stage_label", "event_name", "path_fragment")
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        web_events=events,
        reexported_events=reexport([events[-2]] * 2),
        content_taxonomy=[{"page_path": A, "content_category": "Hearts"}],
        funnel_stages=[
            dict(zip(columns, (n, "f", *stage))) for n, stage in enumerate(stages)
        ],
    )


def cube_rows(platform: str, device: str, *metrics: int) -> list[tuple]:
    groups = [(platform, device), (platform, None), (None, device)]
    keys = [(*group, country) for group in groups for country in ("FR", None)]
    return [(grouping_id, *key, *metrics) for grouping_id, key in enumerate(keys)]


EXPECTED = {
    "audience_cube": [
        *cube_rows("WEB", "desktop", 8, 1, 2, 11000, 1),
        *cube_rows("IOS", "mobile", 3, 1, 1, 4000, 0),
        (6, None, None, "FR", 11, 2, 2, 15000, 1),
        (7, None, None, None, 11, 2, 2, 15000, 1),
    ],
    "rolling_active_users": [
        (MONDAY, 2, 2, 2, 1.0),
        *((date(2021, 1, day), 0, 2, 2, 0.0) for day in range(5, 11)),
        (NEXT_MONDAY, 1, 1, 2, 0.5),
    ],
    "weekly_cohort_retention": [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5)],
    "landing_and_exit_pages": [(A, 2, 2, 1, 1, 1), (B, 2, 1, 2, 0, 0)],
    "scroll_depth_by_page": [(A, 2, 1, 1, 0, 0), (B, 2, 1, 1, 1, 1)],
    "weekly_top_pages": [
        (MONDAY, "CME Module", 1, A, 1, 0),
        (MONDAY, "CME Module", 2, B, 1, 0),
        (NEXT_MONDAY, "CME Module", 1, B, 1, 1),
    ],
    "param_catalog": [
        ("page_view", "ga_session_id", 5, 5, 1.0, 0, 5, 0, 0, "20210104", "20210112"),
        ("page_view", "page_location", 5, 5, 1.0, 5, 0, 0, 0, "20210104", "20210112"),
        (
            "page_view",
            "engagement_time_msec",
            4,
            4,
            0.8,
            0,
            4,
            0,
            0,
            "20210104",
            "20210104",
        ),
        ("page_view", "score", 2, 2, 0.4, 0, 0, 0, 2, "20210104", "20210104"),
    ],
    "floating_param_stats": [("page_view", "score", "double_value", 2, 0.5, 1.5, 1.0)],
    "funnel_by_segment": [
        ("platform", "WEB", 1, 1, 2, None, 100.0),
        ("platform", "WEB", 2, 1, 1, 50.0, 50.0),
        ("platform", "WEB", 3, 1, 1, 0.0, 50.0),
        ("platform", "IOS", 1, 1, 1, None, 100.0),
        ("platform", "IOS", 2, 0, 0, 100.0, 0.0),
        ("platform", "IOS", 3, 0, 0, None, 0.0),
    ],
    "configured_funnels": [
        ("f", 1, "read", 1, 2, None, 100.0),
        ("f", 2, "start", 1, 1, 50.0, 50.0),
        ("f", 3, "never", 0, 0, 100.0, 0.0),
    ],
    "category_performance": [("Hearts", 1, 3, 2, 1, 0, 0), ("Other", 1, 2, 1, 2, 0, 0)],
    "campaign_performance": [
        ("letter", "email", "winter", 1, 1, 1, 11.0, 1, 1),
        ("search", "organic", None, 1, 1, 0, 4.0, 0, 0),
    ],
    "visit_facts": [
        (
            "ann",
            1,
            FIRST_US + 1,
            FIRST_US + 6,
            6,
            2,
            1,
            1,
            0,
            11000,
            A,
            B,
            "letter",
            "email",
        ),
        (
            "bob",
            1,
            FIRST_US + 1,
            FIRST_US + 2,
            3,
            2,
            0,
            0,
            0,
            4000,
            A,
            A,
            "search",
            "organic",
        ),
        ("ann", 2, NEXT_US + 1, NEXT_US + 2, 2, 1, 0, 0, 0, None, B, B, None, None),
    ],
    "reexport_changes": [
        ("20210112", "page_view", 1, 1, 0),
        ("20210112", "scroll", 0, 0, 1),
    ],
    "session_key_audit": [(1, 2, 1, 2, 2, 9), (2, 1, 1, 0, 0, 2)],
    "shard_quality_audit": [
        ("20210104", 9, 1, 0, None, 0, 0, 0, 0),
        *((f"202101{day:02}", 0, 0, 0, None, 0, 0, 0, 0) for day in range(5, 12)),
        ("20210112", 2, 0, 2, 1, 0, 0, 0, 0),
    ],
}

# These jobs return many rows, so only a filtered subset is checked.
RESULT_FILTERS = {
    "param_catalog": "event_name = 'page_view'",
    "funnel_by_segment": "dimension = 'platform'",
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_result(spark, worked_log, job):
    assert_same_rows(
        jobs()[job](spark, worked_log).filter(RESULT_FILTERS.get(job, "true")),
        EXPECTED[job],
    )


def test_heat_table_min_max_normalizes_rates(spark, site):
    engaged_sessions_by_source = {"a": 4, "b": 8, "c": 20}
    events = [
        event(
            "session_start",
            session=100 * engaged + n,
            ms=20_000 * (n < engaged),
            origin=(source,),
        )
        for source, engaged in engaged_sessions_by_source.items()
        for n in range(20)
    ]
    result_df = traffic_heat_table(
        spark, site([*events, event("add_to_cart", session=400)])
    )
    heat_df = result_df.select(
        "source", "engagement_rate_pct", "engagement_heat", "completion_heat"
    )
    assert_same_rows(
        heat_df,
        [("a", 20.0, 0.0, None), ("b", 40.0, 0.25, None), ("c", 100.0, 1.0, None)],
    )


def test_module_is_credited_once_across_url_variants(spark, site):
    def make_completion(
        url: str | None, hours: float, day: str = "20210115", **columns
    ) -> dict:
        credit_params = [entry("credit_hours", hours, "float_value")]
        return event(
            "purchase", day=day, url=url, params=credit_params, user_id="ann", **columns
        )

    events = [
        make_completion("https://site.example/cme/a", 1.5, "20201231"),
        make_completion("HTTP://WWW.SITE.EXAMPLE/CME/A//#quiz", nan),
        make_completion(" /cme/a/?again", inf),
        make_completion("https://site.example/cme/b", 0.5, event_date="soon"),
        make_completion(None, 9.0),
    ]
    assert_same_rows(
        credit_transcripts(spark, site(events)).drop("user_id", "avg_quiz_score"),
        [(date(2020, 12, 1), 1, 1.5, 1.5), (date(2021, 1, 1), 1, 0.5, 2.0)],
    )
