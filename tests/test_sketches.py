"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from readtrail.analysis.sketches import (
    approx_category_overlap,
    approx_engagement_quantiles,
    approx_frequent_urls,
    approx_reach_by_range,
)
from readtrail.functions.dates import MINUTE_US
from readtrail.streaming.windows import stream_active_users
from tests.support.compare import to_tuples, run_sql
from tests.support.tables import event, write_tables


@pytest.fixture(scope="module")
def crowded_site(tmp_path_factory) -> str:
    """Write a dataset with too many distinct users, visits and URLs for any sketch to be exact."""
    category_by_page = {"/cme/a": "A", "/news/b": "B"}
    events = [
        event(
            user=str(n),
            session=n,
            at=n % 40 * MINUTE_US,
            ms=n**2 % 100_003,
            url=f"{page}?{n if n % 4 else int(n**0.4)}",
        )
        for page, start_id in zip(category_by_page, (0, 100_000))
        for n in range(start_id, start_id + 140_000)
    ]
    taxonomy = [
        {"page_path": page, "content_category": name}
        for page, name in category_by_page.items()
    ]
    dataset_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(dataset_dir, web_events=events, content_taxonomy=taxonomy)


@pytest.fixture(params=["messy_site", "crowded_site"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_reach_from_daily_sketches(spark, data_dir):
    query = """
        SELECT days, path_category, count(*), count(DISTINCT user_pseudo_id),
            count(DISTINCT session_id)
        FROM event_rows
        JOIN (VALUES (7, '20210125'), (30, '20210102'), (90, '20201103')) AS ranges (days, since)
            ON shard_date BETWEEN since AND '20210131'
        WHERE event_name = 'page_view' AND page_path IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = sorted(to_tuples(run_sql(data_dir, query, "event_rows")))
    assert sorted(to_tuples(approx_reach_by_range(spark, data_dir))) == [
        (*row[:3], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in exact_rows
    ]


def test_quantiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT device, list(total ORDER BY total) FROM (
            SELECT min(device.category) AS device, sum(active_ms)::BIGINT AS total
            FROM visit_rows GROUP BY user_pseudo_id, session_id HAVING total IS NOT NULL
        ) GROUP BY ALL
    """
    totals_by_device = dict(to_tuples(run_sql(data_dir, query, "visit_rows")))
    quantiles = to_tuples(approx_engagement_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(totals_by_device)
    for device, percentile, visit_count, value in quantiles:
        totals = totals_by_device[device]
        assert visit_count == len(totals) and value in totals
        assert bisect_left(totals, value) <= (percentile + 0.5) / 100 * visit_count
        assert bisect_right(totals, value) >= (percentile - 0.5) / 100 * visit_count


def test_frequent_urls_include_all_heavy_hitters_and_no_rare_urls(spark, data_dir):
    query = """
        SELECT page_location, count(*) FROM event_rows
        WHERE event_name = 'page_view' AND page_location IS NOT NULL GROUP BY ALL
    """
    views_by_url = dict(to_tuples(run_sql(data_dir, query, "event_rows")))
    exact_total = sum(views_by_url.values())
    reported_rows = to_tuples(approx_frequent_urls(spark, data_dir))
    frequent_urls = {
        url for url, count in views_by_url.items() if count >= 0.002 * exact_total
    }
    assert frequent_urls and frequent_urls <= {url for url, *_ in reported_rows}
    for url, estimate, total_views in reported_rows:
        assert views_by_url[url] >= 0.001 * exact_total and total_views == exact_total
        assert abs(estimate - views_by_url[url]) <= 0.0005 * exact_total


def test_category_overlap_is_within_error_bounds(spark, data_dir):
    query = """
        SELECT coalesce(content_category, 'Other'), list(user_pseudo_id)
        FROM event_rows LEFT JOIN content_taxonomy USING (page_path)
        WHERE event_name = 'page_view' AND page_path IS NOT NULL AND user_pseudo_id IS NOT NULL
        GROUP BY ALL
    """
    users = {
        category: set(ids)
        for category, ids in to_tuples(run_sql(data_dir, query, "event_rows"))
    }
    overlaps = sorted(to_tuples(approx_category_overlap(spark, data_dir)))
    assert [row[:2] for row in overlaps] == list(combinations(sorted(users), 2))
    for a, b, users_a, users_b, shared_users in overlaps:
        assert (users_a, users_b) == (
            approx_estimate(len(users[a])),
            approx_estimate(len(users[b])),
        )
        assert 0 <= shared_users <= min(users_a, users_b)
        assert abs(shared_users - len(users[a] & users[b])) <= max(
            3, 0.03 * len(users[a] | users[b])
        )


def test_active_users_per_sliding_window(spark, data_dir):
    query = """
        SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(event_timestamp))
                - INTERVAL (back) MINUTE,
            count(*), count(DISTINCT user_pseudo_id)
        FROM web_events, (VALUES (0), (10), (20)) AS steps (back)
        WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = sorted(to_tuples(run_sql(data_dir, query)))
    assert sorted(to_tuples(stream_active_users(spark, data_dir))) == [
        (start, event_count, approx_estimate(user_count))
        for start, event_count, user_count in exact_rows
    ]
