"""Test graph algorithms and the jobs built on them against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from readtrail.analysis.audience import identity_stitching
from readtrail.analysis.channels import channel_removal_effects
from readtrail.analysis.navigation import click_depth, page_importance
from readtrail.operators import graphs
from readtrail.sources.workspace import materialise
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_tuples, run_sql
from tests.support.tables import event, make_df

EDGE_SCHEMA = "source string, target string"


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    """Return a list that records each `materialise` call made by a graph algorithm."""
    calls = []
    monkeypatch.setattr(
        graphs, "materialise", lambda df: calls.append(1) or materialise(df)
    )
    return calls


def navigation_graph(data_dir: str) -> tuple[list[str], list[tuple]]:
    """Return the pages by descending session count and the weighted transitions between them."""
    pages_sql = """
        SELECT page_path FROM trail_views GROUP BY ALL
        ORDER BY count(DISTINCT (user_pseudo_id, session_id)) DESC, page_path
    """
    transitions_sql = "SELECT from_page, to_page, moves FROM page_transitions"
    return (
        [page for (page,) in to_tuples(run_sql(data_dir, pages_sql, "trail_views"))],
        to_tuples(run_sql(data_dir, transitions_sql, "page_transitions")),
    )


def test_connected_components_converge_quickly_on_long_chains_and_stars(
    spark, stored_steps
):
    rng = Random(1)
    edges = [
        *pairwise(f"chain{n:04}" for n in range(1000)),
        *(("hub", f"leaf{n}") for n in range(1000)),
        *((f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)),
        ("loop", "loop"),
    ]
    members = defaultdict(set)
    for node, component in to_tuples(
        graphs.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == brute_force.reference_components(
        edges
    )
    assert len(stored_steps) < 30


def test_hop_distances_are_exact_and_converge_quickly_on_long_chains(
    spark, stored_steps
):
    one_way = ["root", *(f"a{n}" for n in range(300))]
    two_way = ["root", *(f"b{n}" for n in range(120))]
    edges = [*pairwise(one_way), *pairwise(two_way), *pairwise(reversed(two_way))]
    layers = [["root"], *([f"c{n}{suffix}" for suffix in "xyz"] for n in range(100))]
    edges += [
        edge
        for layer, next_layer in pairwise(layers)
        for edge in product(layer, next_layer)
    ]
    edges += [("loop0", "loop1"), ("loop1", "loop2"), ("loop2", "loop0")]
    edges += [("b40", "a70"), ("a200", "root"), ("unreachable", "a5")]
    roots_df = make_df(spark, [("root",)], "node string")
    distances_df = graphs.hop_distances(make_df(spark, edges, EDGE_SCHEMA), roots_df)
    assert dict(to_tuples(distances_df)) == brute_force.reference_hop_distances(
        edges, "root"
    )
    assert len(stored_steps) < 60


def test_page_rank_is_within_tolerance_when_hubs_are_split(spark):
    rng = Random(2)
    nodes = [f"n{i}" for i in range(40)]
    edges = [("n0", node, 1) for node in nodes[1:30]] + [
        ("n38", "n39", 1),
        ("n39", "n38", 5),
    ]
    edges += [(rng.choice(nodes[:25]), rng.choice(nodes), 3) for _ in range(40)]
    scores_df = graphs.page_rank(
        make_df(spark, zip(nodes), "node string"),
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight long"),
        damping=0.5,
        tolerance=1e-6,
        links_per_lane=4,
    )
    expected = brute_force.reference_page_rank(nodes, edges, damping=0.5)
    assert (
        sum(abs(score - expected.pop(node)) for node, score in to_tuples(scores_df))
        < 1e-6
    )
    assert not expected


def test_page_rank_does_not_broadcast_edges_or_scores(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        graphs, "materialise", lambda df: df.explain() or materialise(df)
    )
    nodes_df = materialise(make_df(spark, zip("ab"), "node string"))
    edges_df = materialise(
        make_df(spark, [("a", "b", 1), ("b", "a", 2)], f"{EDGE_SCHEMA}, weight long")
    )
    assert_same_rows(graphs.page_rank(nodes_df, edges_df), [("a", 0.5), ("b", 0.5)])
    plans = capsys.readouterr().out
    assert "Join" in plans and "BroadcastExchange" not in plans


def test_page_importance_matches_reference_page_rank(spark, messy_site):
    expected = brute_force.reference_page_rank(*navigation_graph(messy_site))
    assert_same_rows(page_importance(spark, messy_site), expected.items())


def test_page_importance_is_uniform_without_transitions(spark, site):
    data_dir = site([event(session=i, url=f"/{i}") for i in range(4)])
    assert_same_rows(
        page_importance(spark, data_dir), [(f"/{n}", 0.25) for n in range(4)]
    )


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_click_depth_matches_breadth_first_search(
    spark, messy_site, sample_data, tables
):
    data_dir = messy_site if tables == "messy" else str(sample_data / "sf0.001")
    pages, transitions = navigation_graph(data_dir)
    depths = brute_force.reference_hop_distances(transitions, pages[0])
    predecessors = {}
    for source, target, _ in sorted(transitions):
        if source in depths and depths[source] + 1 == depths[target]:
            predecessors.setdefault(target, source)
    expected = [(page, depths.get(page), predecessors.get(page)) for page in pages]
    assert_same_rows(click_depth(spark, data_dir), expected)


def test_identity_stitching_links_cookies_transitively_through_logins(
    spark, messy_site
):
    id_pairs = to_tuples(
        run_sql(messy_site, "SELECT DISTINCT user_pseudo_id, user_id FROM web_events")
    )
    edges = [
        (("cookie", cookie), ("login", login) if login else ("cookie", cookie))
        for cookie, login in id_pairs
        if cookie is not None
    ]
    expected = []
    for component in brute_force.reference_components(edges):
        cookies = [id_value for id_type, id_value in component if id_type == "cookie"]
        expected += [
            (c, min(cookies), len(cookies), len(component) - len(cookies))
            for c in cookies
        ]
    assert_same_rows(identity_stitching(spark, messy_site), expected)


def test_identity_stitching_does_not_merge_colliding_login_and_cookie_ids(spark, site):
    data_dir = site(
        [event(user="a", user_id="b"), event(user="b"), event(user=None, user_id="b")]
    )
    assert_same_rows(
        identity_stitching(spark, data_dir), [("a", "a", 1, 1), ("b", "b", 1, 0)]
    )


def completion_probability(
    journeys: list[list[str]], removed_channel: str | None = None
) -> float:
    transition_counts = Counter(
        pair for journey in journeys for pair in pairwise(journey)
    )
    state_counts = Counter(state for journey in journeys for state in journey)
    probs = Counter()
    for _ in range(2000):
        probs, prev_probs = Counter(Completed=1), probs
        for (state, next_state), count in transition_counts.items():
            if state != removed_channel:
                probs[state] += prev_probs[next_state] * count / state_counts[state]
    return probs["Start"]


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_removal_effects_match_reference_markov_chain(
    spark, messy_site, sample_data, tables
):
    data_dir = messy_site if tables == "messy" else str(sample_data / "sf0.01")
    query = """
        SELECT DISTINCT user_pseudo_id, event_timestamp,
            if(event_name = 'purchase', 'Completed', channel_group) AS state
        FROM event_rows
        WHERE event_name IN ('purchase', 'session_start')
            AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
        ORDER BY event_timestamp, state = 'Completed', state
    """
    states_by_user = defaultdict(list)
    for user, _, state in to_tuples(run_sql(data_dir, query, "event_rows")):
        if "Completed" not in states_by_user[user]:
            states_by_user[user].append(state)
    journeys = [
        ["Start", *states]
        for states in states_by_user.values()
        if states != ["Completed"]
    ]
    touches = Counter(state for journey in journeys for state in journey[1:])
    completions = touches.pop("Completed")
    baseline = completion_probability(journeys)
    effects = {
        channel: 1 - completion_probability(journeys, channel) / baseline
        for channel in touches
    }
    expected = [
        (
            channel,
            touches[channel],
            effect,
            completions * effect / sum(effects.values()),
        )
        for channel, effect in effects.items()
    ]
    assert_same_rows(channel_removal_effects(spark, data_dir), expected)


def test_removal_effects_are_null_without_completions(spark, site):
    data_dir = site([event("session_start", origin=("letter", "email"))])
    assert to_tuples(channel_removal_effects(spark, data_dir)) == [
        ("Email", 1, None, None)
    ]
