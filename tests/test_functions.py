"""Test column expressions against explicit cases and pure Python reference implementations."""

from datetime import date
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from readtrail.events.fields import fingerprint
from readtrail.functions.dates import parse_day, week_start
from readtrail.functions.expressions import quote
from readtrail.functions.labels import (
    CategoryRule,
    ChannelRule,
    channel_group,
    content_category,
    domain_event,
)
from readtrail.functions.params import param
from readtrail.functions.rates import mean_seconds, percent, rounded_ratio
from readtrail.functions.urls import page_path, url_host
from readtrail.sources.tables import read_events
from tests.support.tables import entry, event, make_df

few_large_examples = settings(max_examples=6, deadline=None, database=None)


def evaluate(spark, column, rows, schema) -> list:
    return [row[0] for row in make_df(spark, rows, schema).select(column).collect()]


def assert_maps(spark, column, cases: dict, schema: str) -> None:
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert dict(zip(cases, evaluate(spark, column, rows, schema))) == cases


def test_page_path_strips_query_and_one_trailing_slash(spark):
    cases = {
        "https://h/guide/a/?q=1#top": "https://h/guide/a",
        "https://h/news/a#top": "https://h/news/a#top",
        "https://h/cme//": "https://h/cme/",
        "https://h/a?x=/?y=2": "https://h/a",
        "https://h/a/\n": "https://h/a/\n",
        "HTTP://H/A ": "HTTP://H/A ",
        "/": "",
        None: None,
    }
    assert_maps(spark, page_path("url"), cases, "url string")


@few_large_examples
@given(st.lists(st.text("/?a#\né", max_size=7), min_size=100))
def test_page_path_matches_python_reference(spark, urls):
    paths = evaluate(spark, page_path("url"), zip(urls), "url string")
    assert paths == [url.split("?")[0].removesuffix("/") for url in urls]


def test_url_host_parses_only_http_and_https_urls(spark):
    cases = {
        "HTTPS://WWW.Site.Example:8443/a": "www.site.example",
        "http://a?b/c": "a",
        "http://a#b": "a",
        "https:///a": None,
        " https://a": None,
        "app://a": None,
        None: None,
    }
    assert_maps(spark, url_host("url"), cases, "url string")


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark):
    invalid = (
        "20210229",
        "20211301",
        "2021-1-2",
        "2021012",
        "202101021",
        "2021011 ",
        "00000101",
    )
    cases = {
        "20200229": date(2020, 2, 29),
        "00010101": date(1, 1, 1),
        **dict.fromkeys((*invalid, "20210102\n", "+2021012", "", None)),
    }
    assert_maps(spark, parse_day("text"), cases, "text string")


def test_parse_day_matches_python_for_every_month_and_day(spark):
    def parse_date_or_none(text: str) -> date | None:
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    years = (0, 1, 999, 1582, 1900, 2000, 2021, 9999)
    date_strings = [
        f"{year:04}{month_day:04}" for year in years for month_day in range(1400)
    ]
    date_strings += [
        "99999999",
        "-2021010",
        "2147483647",
        "-2147483648",
        "2021.101",
        " 2021011",
    ]
    parsed_dates = evaluate(spark, parse_day("text"), zip(date_strings), "text string")
    assert parsed_dates == [parse_date_or_none(text) for text in date_strings]


def test_weeks_start_on_monday(spark):
    cases = {date(2021, 1, 3): date(2020, 12, 28), date(2021, 1, 4): date(2021, 1, 4)}
    assert_maps(spark, week_start("day"), cases, "day date")


def test_rates_round_half_away_from_zero(spark):
    rates = {
        (23, 4000): 0.58,
        (-23, 4000): -0.58,
        (97, 160): 60.63,
        (3, 1): 300,
        (1, 0): None,
    }
    assert_maps(spark, percent("a", "b"), rates, "a long, b long")
    means = {(1050, 1): 1.1, (2099, 2): 1.0, (2**62, 2**40): 4194.3, (None, 0): None}
    assert_maps(spark, mean_seconds("a", "b"), means, "a long, b long")


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 4000)), min_size=100
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    def reference_ratio(numerator: int, denominator: int) -> float:
        hundredths = floor(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
        return (hundredths if numerator > 0 else -hundredths) / 100

    ratios = evaluate(spark, rounded_ratio("a", "b", 2), pairs, "a long, b long")
    assert ratios == [reference_ratio(*pair) for pair in pairs]


def test_content_category_uses_first_matching_rule(spark):
    cases = {
        "https://h/news/journal/b": "Clinical Journal",
        "https://h/en/symposium/a": "Symposium",
        "https://h/cme": "Other",
        "https://h/CME/a": "Other",
    }
    assert_maps(spark, content_category(), cases, "page_path string")


def test_channel_group_requires_exact_match(spark):
    cases = {
        ("(direct)", "(none)"): "Direct",
        ("(direct)", "email"): "Email",
        (None, "cpc"): "Paid Search",
        ("partner", "(none)"): "Other",
        ("search", "Organic"): "Other",
        ("(direct)", None): "Other",
    }
    assert_maps(spark, channel_group(), cases, "source string, medium string")


def test_label_rules_and_event_names_can_be_overridden(spark):
    category = content_category("x", [CategoryRule("1%_", "Top")])
    channel = channel_group("x", "x", [ChannelRule("Print", ("qr",))])
    assert_maps(spark, category, {"a1%_": "Top", "a1bc": "Other"}, "x string")
    assert_maps(spark, channel, {"qr": "Print", "email": "Other"}, "x string")
    assert_maps(
        spark,
        domain_event("x", {"a": "b"}),
        {"a": "b", "c": "c", None: None},
        "x string",
    )


def test_quote_round_trips_special_characters(spark):
    texts = [
        "it's",
        "a\\n\\",
        "\\%\\_",
        "${spark.app.name}",
        "a\nb\0",
        "\U0001f600",
        "--",
        "",
    ]
    assert (
        list(spark.range(1).select(*(F.expr(quote(text)) for text in texts)).first())
        == texts
    )


def test_param_reads_requested_field_of_first_matching_entry(spark, site):
    param_lists = [
        [entry("other", 1), entry("k", 2), entry("k", 3)],
        [None, entry(None, 1), entry("k", 4)],
        [entry("k", "5"), entry("k", 5)],
        [{"key": "k", "value": None}, entry("k", 6)],
        [entry("K", 7)],
        [],
        None,
    ]
    events_df = read_events(
        spark, site([event(event_params=entries) for entries in param_lists])
    )
    values = [row[0] for row in events_df.select(param("k", "int_value")).collect()]
    assert values == [2, 4, None, None, None, None, None]


def test_strict_param_raises_only_for_duplicate_key(spark, site):
    entries = [entry("tag", "a"), entry("tag", "a"), entry("hours", 1.5, "float_value")]
    events_df = read_events(spark, site([event(params=entries)]))
    assert (
        events_df.select(param("hours", "float_value", strict=True)).first()[0] == 1.5
    )
    with pytest.raises(PySparkException, match="'tag' more than once"):
        events_df.select(param("tag", "string_value", strict=True)).collect()


def test_fingerprint_ignores_only_shard_date(spark, site):
    first, second = entry("a", 1), entry("b", 2)
    variants = [
        *(
            event(event_params=params)
            for params in (None, [], [None], [first, second], [second, first])
        ),
        *(
            event(geo=geo)
            for geo in (None, {}, {"country": "x"}, {"region": "x"}, {"region": ""})
        ),
    ]
    duplicates = [{**row, "shard_date": "20210116"} for row in variants]
    events_df = read_events(spark, site(variants + duplicates))
    assert events_df.select(fingerprint()).distinct().count() == len(variants)
