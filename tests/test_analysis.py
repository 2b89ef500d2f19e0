"""Boundary condition tests for the analysis, audit and repair jobs, using hand-built events."""

from datetime import date

import pytest

from readtrail.analysis.channels import channel_anomalies, completion_attribution
from readtrail.analysis.credits import credit_transcripts
from readtrail.analysis.funnels import module_completion, ordered_cme_funnel
from readtrail.analysis.navigation import paths_to_module_start
from readtrail.analysis.rules import apply_category_rules
from readtrail.functions.dates import DAY_US, HOUR_US, MINUTE_US, SECOND_US
from readtrail.quality.audits import suspected_robots
from readtrail.quality.impact import cleaning_impact
from readtrail.quality.repairs import recover_session_ids
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import DAY, entry, event, make_df, midnight_us


@pytest.mark.parametrize("max_inline", [0, 10])
def test_first_matching_category_rule_applies_when_inlined_or_joined(spark, max_inline):
    rules = [
        (3, "/cme/", "Late"),
        (1, "_10%", "List"),
        (2, "/cme/", "Course"),
        (9, "", "Any"),
    ]
    expected = [
        ("/cme/top_10%", 1, "List"),
        ("/cme/topX10Y", 2, "Course"),
        ("/cme/", 2, "Course"),
        ("/CME/", 9, "Any"),
        ("", 9, "Any"),
    ]
    categorised_df = apply_category_rules(
        make_df(spark, [row[:1] for row in expected], "page_path string"),
        make_df(
            spark, rules, "rule_id long, path_fragment string, content_category string"
        ),
        max_inline,
    )
    assert_same_rows(categorised_df, expected)


def test_attribution_lookback_window_is_exactly_thirty_days(spark, site):
    touchpoints = {
        -30 * DAY_US - 1: "cpc",
        -30 * DAY_US: "organic",
        -5: "email",
        0: "email",
        1: "cpc",
    }
    events = [
        event("session_start", at=offset_us, origin=("s", medium))
        for offset_us, medium in touchpoints.items()
    ]
    data_dir = site(
        [*events, *events, event("purchase"), event("purchase", "stranger")]
    )
    assert_same_rows(
        completion_attribution(spark, data_dir),
        [
            ("Organic Search", 1, 0, 1 / 3),
            ("Email", 0, 1, 2 / 3),
            ("Unattributed", 1, 1, 1.0),
        ],
    )


def test_ordered_funnel_ignores_out_of_order_steps(spark, site):
    steps = [
        "purchase",
        "add_to_cart",
        "page_view",
        "purchase",
        "add_to_cart",
        "purchase",
    ]
    events = [
        event(name, at=hour * HOUR_US, url="/cme/a") for hour, name in enumerate(steps)
    ]
    drop_off_events = [{**row, "user_pseudo_id": "other"} for row in events[:4]]
    assert to_tuples(ordered_cme_funnel(spark, site(events + drop_off_events))) == [
        (1, 2, 2, None, None),
        (2, 1, 1, 50.0, 7200.0),
        (3, 1, 1, 0.0, 3600.0),
    ]


def test_median_completion_time_is_interpolated_and_spans_sessions(spark, site):
    seconds_by_user = {"a": 0, "b": 10, "c": 15, "d": 10**6, "too early": -1}
    starts = [event("add_to_cart", user, url="/m") for user in seconds_by_user]
    completions = [
        event("purchase", user, 2, at=n * SECOND_US, url="/m/")
        for user, n in seconds_by_user.items()
    ]
    assert to_tuples(module_completion(spark, site(starts + completions))) == [
        ("/m", 5, 4, 80.0, 12.5)
    ]


def test_path_collapses_reloads_and_ends_at_first_module_start(spark, site):
    page_views = [
        event(at=n * 7 * MINUTE_US, url=page) for n, page in enumerate("abccccbbde")
    ]
    starts = [event("add_to_cart", at=n * 7 * MINUTE_US) for n in (7, 9)]
    paths_df = paths_to_module_start(
        spark, site([*page_views, *starts, event("purchase")])
    )
    assert to_tuples(paths_df) == [("b", "c", "b", 1, 0)]


def test_zero_variance_baseline_flags_no_anomaly(spark, site):
    daily_session_counts = {"email": [2] * 28 + [50], "organic": [2, 3] * 14 + [50]}
    session_starts = [
        event("session_start", session=n, day=f"202101{day:02}", origin=("s", medium))
        for medium, counts in daily_session_counts.items()
        for day, count in enumerate(counts, 1)
        for n in range(count)
    ]
    scored_df = channel_anomalies(spark, site(session_starts)).filter(
        "baseline_mean IS NOT NULL"
    )
    assert dict(scored_df.select("channel_group", "anomalous").collect()) == {
        "Email": False,
        "Organic Search": True,
    }


def test_bot_detection_requires_thirty_page_views_in_under_a_minute(spark, site):
    def make_page_views(user: str, last_us: int) -> list[dict]:
        return [
            event(user=user, at=offset_us - SECOND_US)
            for offset_us in (*range(29), last_us, last_us)
        ]

    data_dir = site(
        make_page_views("robot", MINUTE_US - 1) + make_page_views("person", MINUTE_US)
    )
    start_us = midnight_us(DAY) - SECOND_US
    assert_same_rows(
        suspected_robots(spark, data_dir),
        [
            ("robot", 30, 30, start_us + MINUTE_US - 1, True),
            ("person", 30, 29, start_us + 28, False),
        ],
    )


def test_session_id_recovery_fills_all_duplicates_without_chaining(spark, site):
    orphan_events = [event(session=None, at=30 * MINUTE_US)] * 20_001
    event_after_timeout = event(session=None, at=30 * MINUTE_US + 1)
    recovered_df = recover_session_ids(
        spark, site([event(), event(session=2), *orphan_events, event_after_timeout])
    )
    assert dict(recovered_df.groupBy("session_id").count().collect()) == {
        2: 20_001,
        None: 1,
    }


def test_cleaning_removes_duplicates_then_bots(spark, site):
    bot_events = [
        event(user="robot", session=2, at=offset_us) for offset_us in range(30)
    ]
    impact_df = cleaning_impact(
        spark, site([event(ms=6000), event(ms=6000), *bot_events])
    )
    assert to_tuples(impact_df.select("log", "sessions", "engaged_sessions")) == [
        ("as reported", 2, 1),
        ("without copies", 2, 0),
        ("without copies and robots", 1, 0),
    ]


def test_retaken_module_earns_credit_once(spark, site):
    def make_completion(
        url: str, day: str, credit_param: dict, user_id: str | None = "m"
    ) -> dict:
        return event(
            "purchase", day=day, url=url, params=[credit_param], user_id=user_id
        )

    half_hour = entry("credit_hours", 0.5, "float_value")
    two_hours = entry("credit_hours", 2)
    events = [
        make_completion("/a", "20201231", half_hour),
        make_completion("/a?again", "20210101", half_hour),
        make_completion("/b", "20210102", two_hours),
        make_completion("/c", "20210102", two_hours, user_id=None),
    ]
    assert_same_rows(
        credit_transcripts(spark, site(events)),
        [
            ("m", date(2020, 12, 1), 1, 0.5, None, 0.5),
            ("m", date(2021, 1, 1), 1, 2.0, None, 2.5),
        ],
    )
