"""Test that models beat baselines on held-out data, recover injected effects and avoid leakage."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from readtrail.catalog import jobs
from readtrail.definitions import has_definition
from readtrail.functions.dates import HOUR_US
from readtrail.models.forecast import forecast_sessions, sessions_forecast
from readtrail.models.holdout import campaign_holdout_lift
from readtrail.models.lift import campaign_lift
from readtrail.models.page_categories import page_category_classifier
from readtrail.models.propensity import (
    completion_propensity,
    build_module_start_features,
)
from readtrail.models.recommendations import content_recommendations, recommend
from readtrail.models.segments import audience_segments, compute_category_shares
from readtrail.models.text import classify
from readtrail.models.topics import discover_content_topics, unanswered_searches
from readtrail.sources.tables import read_events
from tests.support.compare import assert_same_rows, to_tuples, run_sql
from tests.support.tables import entry, event, make_df, midnight_us


@pytest.fixture(scope="module")
def large_sample(sample_data) -> str:
    return str(sample_data / "sf0.1")


def make_titled_event(url: str, title: str) -> dict:
    return event(url=url, params=[entry("page_title", title)])


@pytest.mark.parametrize("job", [name for name in jobs() if not has_definition(name)])
def test_model_jobs_return_no_rows_for_empty_input(spark, empty_site, job):
    assert jobs()[job](spark, empty_site).collect() == []


def test_propensity_has_good_auc_and_calibration_on_held_out_sessions(
    spark, large_sample
):
    scored = completion_propensity(spark, large_sample).toPandas()
    positives, negatives = (
        scored.probability[scored.completed == label].values for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.7
    assert scored.probability.mean() == pytest.approx(scored.completed.mean(), abs=0.05)


def test_propensity_scores_every_module_start_after_training_cutoff(spark, messy_site):
    query = f"""
        SELECT user_pseudo_id, session_id,
            min(event_timestamp) FILTER (event_name = 'add_to_cart') AS start_us,
            (max(event_timestamp) FILTER (event_name = 'purchase') > start_us) IS TRUE
        FROM visit_rows GROUP BY 1, 2 HAVING start_us >= {midnight_us("20210101")}
    """
    scored = to_tuples(completion_propensity(spark, messy_site))
    assert_same_rows(
        [row[:4] for row in scored], run_sql(messy_site, query, "visit_rows")
    )
    assert all(0 < row[4] < 1 for row in scored)


def test_module_start_features_do_not_leak_future_events(spark, site):
    before = [
        event(ms=500),
        event("scroll", at=HOUR_US - 1),
        event("add_to_cart", at=HOUR_US),
    ]
    after = [
        event(
            name,
            at=HOUR_US + delay,
            ms=10**6,
            user_id="m",
            platform="IOS",
            origin=("a", "cpc"),
        )
        for name in ("page_view", "scroll", "add_to_cart", "purchase")
        for delay in (1, HOUR_US)
    ]
    without_future, with_future = (
        build_module_start_features(read_events(spark, site(events))).first().asDict()
        for events in (before, before + after)
    )
    assert with_future == {**without_future, "completed": True} != without_future


def test_propensity_defaults_to_one_half_without_training_data(spark, site):
    assert (
        completion_propensity(spark, site([event("add_to_cart")])).first().probability
        == 0.5
    )


def test_segments_explain_most_of_the_variance(spark, large_sample):
    shares_df = compute_category_shares(read_events(spark, large_sample)).where(
        "page_views >= 5"
    )
    users = shares_df.join(
        audience_segments(spark, large_sample), shares_df.columns[:2], "full"
    ).toPandas()
    points = np.stack(users.mix)
    labels = users.segment.values
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * len(points) * points.var(
        axis=0
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() > 0.95


def test_segments_group_identical_vectors_with_fewer_points_than_clusters(spark, site):
    views = {
        "a": ["/cme/x"] * 5,
        "b": ["/cme/y"] * 9,
        "c": ["", "/news/x"] * 3,
        "d": ["/"] * 4,
    }
    data_dir = site(
        [event(user=user, url=url) for user, urls in views.items() for url in urls]
    )
    a, b, c = sorted(audience_segments(spark, data_dir).collect())
    assert (a.page_views, b.page_views, c.page_views) == (5, 9, 6)
    assert a.segment == b.segment != c.segment


def viewed_content_by_user(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the content pages each user viewed in the training and holdout periods."""
    query = """
        SELECT DISTINCT shard_date > '20201231', user_pseudo_id, page_path
        FROM event_rows JOIN content_taxonomy USING (page_path)
        WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL
            AND content_category != 'Navigation'
    """
    splits = defaultdict(set), defaultdict(set)
    for is_holdout, user, page in to_tuples(run_sql(data_dir, query, "event_rows")):
        splits[is_holdout][user].add(page)
    return splits


def recommendations_by_user(recommendations_df) -> dict[str, list]:
    pages_by_user = defaultdict(list)
    for user, rank, page in sorted(to_tuples(recommendations_df)):
        pages_by_user[user].append(page)
        assert rank == len(pages_by_user[user])
    return pages_by_user


def test_recommendations_beat_popularity_baseline_on_held_out_views(
    spark, large_sample
):
    history, holdout = viewed_content_by_user(large_sample)
    reader_counts = Counter(page for pages in history.values() for page in pages)
    popular_pages = sorted(reader_counts, key=lambda page: (-reader_counts[page], page))
    recommended = recommendations_by_user(content_recommendations(spark, large_sample))
    hits = baseline_hits = 0
    for user, seen_pages in history.items():
        assert len((set(recommended[user]) & reader_counts.keys()) - seen_pages) == 10
        hits += not holdout[user].isdisjoint(recommended[user])
        unseen_pages = (page for page in popular_pages if page not in seen_pages)
        baseline_hits += not holdout[user].isdisjoint(islice(unseen_pages, 10))
    assert hits > 1.5 * baseline_hits


def test_recommendation_partition_size_stays_bounded_as_users_grow(spark, monkeypatch):
    patch_target = "readtrail.models.recommendations.CANDIDATES_PER_TASK"
    monkeypatch.setattr(patch_target, 1000, raising=False)

    def get_max_partition_size(num_users: int) -> int:
        views_df = spark.range(num_users).selectExpr(
            "string(id) AS user_pseudo_id", "concat('/a/', id % 5) AS page_path"
        )
        partition_ids_df = recommend(views_df, list_length=1).selectExpr(
            "spark_partition_id()"
        )
        partition_sizes = Counter(to_tuples(partition_ids_df))
        assert partition_sizes.total() == num_users
        return max(partition_sizes.values())

    base_num_users = 200 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(4 * base_num_users) < 1.5 * get_max_partition_size(
        base_num_users
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(4)
    pages = [f"/{section}/{i}" for section in "abc" for i in range(6)]
    history = {f"u{n}": set(rng.sample(pages, n % len(pages) + 1)) for n in range(60)}
    views = [
        (user, page) for user, seen_pages in history.items() for page in seen_pages
    ]
    page_counts = Counter(p for _, p in views)
    section_counts = Counter(p[1] for _, p in views)
    recommended = recommendations_by_user(
        recommend(
            make_df(spark, views, "user_pseudo_id string, page_path string"),
            list_length=3,
        )
    )
    for user, seen_pages in history.items():
        user_counts = Counter(page[1] for page in seen_pages)
        scores = {
            page: page_counts[page]
            * (user_counts[page[1]] / section_counts[page[1]] + 1 / len(views))
            for page in set(pages) - seen_pages
        }
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [scores[page] for page in recommended[user]] == pytest.approx(top_scores)


def test_forecast_beats_historical_mean_baseline(spark, large_sample):
    daily = run_sql(
        large_sample, "FROM channel_anomalies", "channel_anomalies"
    ).to_pandas()
    history = daily[daily.date.between(date(2020, 11, 1), date(2021, 1, 17))]
    forecast = sessions_forecast(spark, large_sample).toPandas().merge(daily)
    means = forecast.channel_group.map(history.groupby("channel_group").sessions.mean())
    assert len(forecast) == 7 * 14 and forecast.actual_sessions.equals(
        forecast.sessions
    )
    mae, baseline_mae = (
        abs(pred - forecast.sessions).mean()
        for pred in (forecast.forecast_sessions, means)
    )
    assert mae < 0.6 * baseline_mae


def test_forecast_follows_weekly_seasonality_ignoring_outliers_and_future_data(spark):
    days = [date(2021, 1, 4) + timedelta(days=n) for n in range(49)]
    seasonal = {day: 100 if day.weekday() < 5 else 0 for day in days}
    observed = seasonal | {days[36]: 5000} | dict.fromkeys(days[42:], 7)
    rows = [("Email", day, n) for day, n in observed.items() if n] + [
        ("Direct", days[45], 9)
    ]
    daily_df = make_df(spark, rows, "channel_group string, date date, sessions long")
    expected = [("Email", day, 7, float(seasonal[day])) for day in days[42:]]
    assert_same_rows(
        forecast_sessions(daily_df, days[0], days[41], horizon=7), expected
    )


def test_classifier_is_accurate_on_held_out_pages(spark, large_sample):
    held_out = page_category_classifier(spark, large_sample).toPandas().dropna()
    assert (held_out.page_path.str.len() % 5 == 0).all() and len(held_out) > 300
    assert (held_out.known_category == held_out.predicted_category).mean() > 0.8


def test_classifier_uses_most_frequent_title_and_case_folded_tokens(spark, site):
    labels = {
        "/a": "Roads",
        "/b": "Hearts",
        "/c": "Hearts",
        "/held": "Roads",
        "/d": None,
    }
    titles = {
        "/a": ["Straße"],
        "/b": ["heart"],
        "/c": ["valve"],
        "/held": ["STRASSE"],
        "/d": ["?"],
    }
    titles["/new"] = ["Valve", "Valve", "Straße", "straße", "straße"]
    data_dir = site(
        [make_titled_event(page, title) for page in titles for title in titles[page]],
        content_taxonomy=[
            {"page_path": p, "content_category": c} for p, c in labels.items()
        ],
    )
    assert sorted(to_tuples(page_category_classifier(spark, data_dir))) == [
        ("/d", "?", None, "Hearts"),
        ("/held", "STRASSE", "Roads", "Roads"),
        ("/new", "Valve", None, "Hearts"),
    ]


@pytest.mark.parametrize("category", [None, "Only"])
def test_classifier_handles_fewer_than_two_categories(spark, site, category):
    taxonomy = [{"page_path": "/a", "content_category": category}]
    data_dir = site(
        [make_titled_event("/a", "x"), make_titled_event("/b", "y")],
        content_taxonomy=taxonomy,
    )
    assert ("/b", "y", None, category) in to_tuples(
        page_category_classifier(spark, data_dir)
    )


def test_topics_rank_themes_by_unanswered_searches(spark, site):
    themes = {
        "heart": ("valve", "pulse"),
        "lung": ("asthma", "cough"),
        "skin": ("rash", "mole"),
    }
    page_views = [
        make_titled_event(
            f"/{theme}/{n}", f"The {theme.title()}: {terms[n % 2]} {theme}{n}"
        )
        for theme, terms in themes.items()
        for n in range(20)
    ]
    term_counts = {
        "Mole RASH ": 20,
        "rash": 9,
        "lung cough": 5,
        "the pulse": 4,
        "the kidney": 3,
        "?": 1,
    }
    searches = [
        event("site_search", params=[entry("search_term", term)])
        for term in Counter(term_counts).elements()
    ]
    # A search also counts as answered if it matches one of a page's less frequent titles.
    retitled_views = [
        make_titled_event("/heart/0", "The Heart: valve heart0"),
        make_titled_event("/heart/0", "Heart murmur"),
    ]
    murmur_search = event("site_search", params=[entry("search_term", "murmur")])
    data_dir = site([*page_views, *searches, *retitled_views, *[murmur_search] * 50])

    topics_df = discover_content_topics(spark, data_dir, max_share=0.5)
    columns = ("theme", "titles", "searches", "unanswered_searches", "top_unanswered")
    assert to_tuples(topics_df.select(*columns)) == [
        ("skin", 20, 29, 20, "mole rash"),
        ("kidney", 0, 3, 3, "the kidney"),
        ("heart", 21, 54, 0, None),
        ("lung", 20, 5, 0, None),
    ]


def test_all_unanswered_searches_are_listed_and_their_theme_counts_matching_titles(
    spark, site
):
    page_views = [
        make_titled_event(f"/{n}", f"{'ab'[n % 2]} t{n}" + " dose" * (n < 2))
        for n in range(40)
    ]
    terms = [f"dose x{n}" for n in range(9)] + ["dose"] * 4
    data_dir = site(
        page_views
        + [event("site_search", params=[entry("search_term", term)]) for term in terms]
    )

    unanswered_df = unanswered_searches(spark, data_dir, max_share=0.5)
    assert_same_rows(unanswered_df, [(term, "dose", 1) for term in terms[:9]])
    topics_df = discover_content_topics(spark, data_dir, max_share=0.5).select(
        "theme", "titles", "searches"
    )
    assert to_tuples(topics_df) == [("dose", 2, 9), ("a", 20, 2), ("b", 20, 2)]


def test_topics_recover_subjects_from_title_prefixes(spark, large_sample):
    query = """
        SELECT DISTINCT lower(split_part(page_title, ':', 1)) FROM event_rows
        WHERE contains(page_title, ':')
    """
    themes = discover_content_topics(spark, large_sample).collect()
    subjects = [row for row in themes if row.is_subject]
    assert_same_rows(
        [[row.theme] for row in subjects], run_sql(large_sample, query, "event_rows")
    )
    assert all(row.searches > row.unanswered_searches for row in subjects)
    assert all(row.titles or row.searches == row.unanswered_searches for row in themes)


def test_classifier_does_not_truncate_large_vocabulary(spark):
    examples_df = spark.range(300_000).selectExpr(
        "array('w' || id) AS words", "string(id % 3) AS kind"
    )
    assert (
        classify(examples_df, "kind", examples_df).where("predicted != kind").count()
        == 0
    )


def test_lift_has_low_false_positive_rate_on_small_placebo_campaigns(spark, site):
    rng, events = Random(1), []
    origins = [("search", "organic")] * 3000 + [
        ("letter", "email", f"c{n}") for n in range(400)
    ] * 12
    for user, origin in enumerate([*origins, ("letter", "email", None)]):
        events.append(event("session_start", str(user), origin=origin))
        events += [event("purchase", str(user))] * (rng.random() < 0.13)
    lifts = campaign_lift(spark, site(events)).collect()

    assert len(lifts) == 401 and None in [row.campaign for row in lifts]
    assert all(row.interval_high > 0 for row in lifts if row.completions == 0)
    assert np.mean([row.interval_high < 0 for row in lifts]) <= 0.025
    # Completion counts are discrete: with 12 users, the tail probability closest to 2.5% is 6%.
    assert np.mean([row.interval_low > 0 for row in lifts]) < 0.08


def test_holdout_lift_uses_first_group_assignment(spark, site):
    def make_sends(
        campaign: str, user_ids: range, held_out: bool, day: int = 15
    ) -> list[dict]:
        fields = {"campaign": campaign, "held_out": held_out}
        return [
            {**fields, "user_id": str(n), "sent_at": datetime(2021, 1, day, tzinfo=UTC)}
            for n in user_ids
        ]

    sends = make_sends("Winter ", range(200), False) + make_sends(
        "winter", range(200, 300), True
    )
    sends += make_sends("winter", range(300), False, day=17) + make_sends(
        "unchecked", range(5), False
    )
    completions = [
        event("purchase", user_id=str(n)) for n in (*range(60), *range(200, 210), 0)
    ]
    outside_window = [
        event("purchase", user_id="99", day=day) for day in ("20210114", "20210122")
    ]
    data_dir = site(completions + outside_window, campaign_sends=sends)
    winter, no_holdout = campaign_holdout_lift(spark, data_dir).collect()

    assert (
        winter[:7] == ("winter", 200, 100, 60, 10, 20, 40)
        and 0 < winter.interval_low < 40
    )
    assert no_holdout[:] == ("unchecked", 5, 0, 5, 0, None, None, None, None)


def test_lift_separates_conversion_and_traffic_effects_from_selection_bias(spark, site):
    def make_cohort(
        day: int, origin: tuple, device: str, num_users: int, num_completions: int
    ) -> list[dict]:
        fields = {
            "day": f"202101{day:02}",
            "origin": origin,
            "device": {"category": device},
        }
        users = [f"{day} {origin} {device} {n}" for n in range(num_users)]
        session_starts = [event("session_start", user, **fields) for user in users]
        return session_starts + [
            event("purchase", user, **fields) for user in users[:num_completions]
        ]

    events = make_cohort(12, ("letter", "email", "blast"), "desktop", 400, 200)
    for day in range(4, 18):
        events += make_cohort(day, ("search", "organic"), "desktop", 100, 50)
        events += make_cohort(day, ("search", "organic"), "mobile", 100, 10)
        events += make_cohort(
            day, ("letter", "email", "keen readers"), "desktop", 20, 10
        )
        events += make_cohort(day, ("search", "cpc", "persuasive"), "mobile", 20, 8)
    lifts = {row.campaign: row for row in campaign_lift(spark, site(events)).collect()}

    incremental = {
        campaign: row.incremental_completions for campaign, row in lifts.items()
    }
    assert incremental == pytest.approx(
        {"blast": 200, "persuasive": 14 * 6, "keen readers": 0}
    )
    assert lifts["keen readers"].interval_low < 0 < lifts["persuasive"].interval_low


@pytest.mark.parametrize(
    "job",
    [
        audience_segments,
        content_recommendations,
        sessions_forecast,
        page_category_classifier,
    ],
)
def test_predictions_are_not_null_on_messy_input(spark, messy_site, job):
    predictions = [row[-1] for row in to_tuples(job(spark, messy_site))]
    assert predictions and None not in predictions
