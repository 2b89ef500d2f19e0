"""Iterative algorithms on graphs given as ``source`` and ``target`` columns.

Each iteration is materialised in the shared workspace, which truncates the lineage and limits
recomputation after an executor loss to one iteration. Joining two materialised tables also lets
Spark apply its own skew join optimisation.
"""

from itertools import count

from pyspark.sql import DataFrame

from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import (
    BUCKET,
    hash_bucket,
    with_group_totals,
    with_bucket,
)
from readtrail.sources.workspace import materialise, release

# A search still running at these iterations is following long chains, so restart shortcut building.
_SHORTCUT_PASSES = (8, 32, 128, 512)

# Maximum in-degree * out-degree of a shortcut's intermediate node. Bounds the number of shortcuts.
_MAX_CHAIN_DEGREE = 16

# Cap the shortcut length, which would otherwise double indefinitely around a cycle.
_MAX_SHORTCUT_HOPS = 2**24

_RANK_STEPS_PER_PASS = 8
LINKS_PER_BUCKET = 1_000_000


def _group_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node within two hops that has the lowest seeded hash."""
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    node_rank, neighbour_rank = (
        f"struct(xxhash64({id_}, {seed}), {id_} AS holder)" for id_ in adjacency.columns
    )
    one_hop_min = materialise(
        adjacency.groupBy("node").agg(
            *named_columns(ticket=f"min(least({node_rank}, {neighbour_rank}))")
        )
    )
    candidates = (
        adjacency.join(one_hop_min, "node")
        .selectExpr("neighbour AS node", "ticket")
        .union(one_hop_min)
    )
    return materialise(
        candidates.groupBy("node").agg(*named_columns(component="min(ticket).holder"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the ID of one member.

    Neighbourhoods are contracted around randomly chosen leaders until no edges remain. The graph
    shrinks by a constant factor per iteration, whether it is a long chain or one large star.
    """
    edges, levels = materialise(edges), []
    while not (levels and edges.isEmpty()):
        leaders = _group_leaders(edges, seed=len(levels))
        levels.append(leaders)
        edges = materialise(
            edges.join(leaders.toDF("source", "one"), "source")
            .select("one", "target")
            .distinct()
            .join(leaders.toDF("target", "other"), "target")
            .filter("one != other")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
            .distinct()
        )
    components = levels.pop()
    for level in reversed(levels):
        components = level.join(
            components.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return components


def _double_jumps(shortcuts: DataFrame, settled_nodes: DataFrame) -> DataFrame:
    """Build shortcut edges of twice the length along chains in the unsettled part of the graph."""
    shortcuts = shortcuts.join(
        settled_nodes.selectExpr("node AS target"), "target", "left_anti"
    )
    chain_nodes = (
        shortcuts.selectExpr(
            "stack(2, target, true, source, false) AS (middle, arrives)"
        )
        .groupBy("middle")
        .agg(*named_columns(ways="count_if(arrives) * count_if(NOT arrives)"))
        .filter(f"ways BETWEEN 1 AND {_MAX_CHAIN_DEGREE}")
    )
    return (
        shortcuts.withColumnRenamed("target", "middle")
        .join(materialise(chain_nodes), "middle", "left_semi")
        .join(shortcuts.selectExpr("source AS middle", "target"), "middle")
        .filter(f"source != target AND hops < {_MAX_SHORTCUT_HOPS}")
        .selectExpr("source", "target", "2 * hops AS hops")
        .distinct()
    )


def hop_distances(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``roots`` with its minimum hop count as ``depth``.

    Runs a breadth-first search over materialised edges with no depth limit. A chain would take one
    iteration per node, so deep searches add shortcut edges of doubling length. Every shortcut is a
    real path and depths are lowered whenever a shorter path is found, so the result stays exact.
    """
    single_hops = edges.selectExpr("source", "target", "1L AS hops")
    search_edges = single_hops
    longest_shortcuts = None
    distances = materialise(roots.selectExpr("node", "0L AS depth", "true AS improved"))
    for iteration in count(1):
        candidates = (
            distances.filter("improved")
            .withColumnRenamed("node", "source")
            .join(search_edges, "source")
            .selectExpr(
                "target AS node", "depth + hops AS depth", "bigint(NULL) AS known"
            )
        )
        previous_distances = distances
        distances = materialise(
            candidates.union(distances.selectExpr("node", "depth", "depth AS known"))
            .groupBy("node")
            .agg(
                *named_columns(
                    depth="min(depth)", improved="NOT min(depth) <=> min(known)"
                )
            )
        )
        release(previous_distances)
        if distances.filter("improved").isEmpty():
            return distances.drop("improved")
        if longest_shortcuts is None and iteration in _SHORTCUT_PASSES:
            longest_shortcuts = single_hops
        if longest_shortcuts is not None:
            longest_shortcuts = materialise(
                _double_jumps(
                    longest_shortcuts, distances.filter(f"depth <= {iteration}")
                )
            )
            if longest_shortcuts.isEmpty():
                longest_shortcuts = None
            else:
                search_edges = search_edges.union(longest_shortcuts)


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, links_per_lane: int
) -> DataFrame:
    """Compute each link's transition probability and assign it to a salt bucket of bounded size.

    Each node also gets a zero-weight self-loop, which keeps it in the result of every step.
    """
    links = edges.selectExpr("source", "target", "weight", "false AS own").union(
        nodes.selectExpr("node", "node", "0", "true")
    )
    links_with_totals = with_group_totals(
        links.hint("merge"),
        ["source"],
        hash_bucket("target"),
        total=("sum", "weight"),
        degree=("sum", "1"),
    )
    bucket_count_expr = f"ceil(degree / {links_per_lane})"
    return links_with_totals.selectExpr(
        "source",
        "target",
        "own",
        "IF(own, 0, weight / total) AS share",
        f"{bucket_count_expr} AS source_lanes",
        f"pmod(xxhash64(target), {bucket_count_expr}) AS {BUCKET}",
    )


def _propagate_scores(
    scores: DataFrame, links: DataFrame, base_score: float, has_hubs: bool
) -> DataFrame:
    """Run one PageRank step using a shuffle hash join.

    A materialised graph compresses so well that Spark would otherwise underestimate its size and
    repeatedly broadcast the links or the scores through the driver.
    """
    source_scores = scores.selectExpr("node AS source", "score", "lanes")
    join_keys = ["source"]
    if has_hubs:
        source_scores = with_bucket(source_scores, "explode(sequence(0, lanes - 1))")
        join_keys = ["source", BUCKET]
    return (
        source_scores.hint("shuffle_hash")
        .join(links, join_keys)
        .groupBy(*named_columns(node="target"))
        .agg(
            *named_columns(
                score=f"{base_score!r}D + sum(share * score)",
                before="max(IF(own, score, NULL))",
                lanes="max(IF(own, source_lanes, NULL))",
            )
        )
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_lane: int = LINKS_PER_BUCKET,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges must have a positive ``weight``. Dangling nodes distribute their score evenly over all
    nodes. Scores sum to 1, and their total error is at most ``tolerance``.

    Teleportation and dangling nodes give every node the same base score, and any fixed base score
    yields the same result up to a scale factor. Several steps can therefore run as one plan with no
    global aggregation between them. The base score is adjusted between passes only to speed up
    convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialise(_build_transition_links(nodes, edges, links_per_lane))
    links = transitions.withColumn("share", transitions["share"] * damping)
    scores = links.filter("own").selectExpr(
        "source AS node", "1D AS score", "source_lanes AS lanes"
    )
    node_count, has_hubs = scores.selectExpr("count(*)", "any(lanes > 1)").first()
    base_score, total_score = 1 - damping, 1.0
    while node_count:
        previous_scores = scores
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = _propagate_scores(scores, links, base_score, has_hubs)
        scores = materialise(scores)
        release(previous_scores)
        total_score, lost_mass, l1_delta = scores.selectExpr(
            "sum(score)", "sum(before - score)", "sum(abs(before - score))"
        ).first()
        if 2 * l1_delta * damping / (1 - damping) <= tolerance * total_score:
            break
        base_score += lost_mass / node_count
    return scores.selectExpr("node", f"score / {total_score!r}D AS score")
