from collections import Counter
from itertools import combinations, pairwise
from math import log
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from readtrail.llm import jobs
from readtrail.llm.hashing import deterministic_random_bits
from readtrail.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from readtrail.llm.weighted_minhash import compute_weighted_minhash
from readtrail.operators import graphs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    sort_rows,
)
from tests.support import brute_force
from tests.support.tables import make_df


def brute_force_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts_by_text = {text: count_shingles(text.lower().split()) for _, text in rows}
    doc_freqs = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: 1 + log(len(counts_by_text) / doc_freq, len(counts_by_text))
        for shingle, doc_freq in doc_freqs.items()
    }
    weights = {
        text: {
            shingle: (1 + log(count)) * idf[shingle]
            for shingle, count in counts.items()
        }
        for text, counts in counts_by_text.items()
    }
    totals = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }
    clusters = {text: {text} for text in weights}
    for left, right in combinations(weights, 2):
        a, b = weights[left], weights[right]
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection >= threshold * (totals[left] + totals[right] - intersection):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    cluster_ids = {
        text: min(map(min_id_by_text.get, members))
        for text, members in clusters.items()
    }
    return [
        (doc_id, cluster_ids[text], doc_id != cluster_ids[text])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("size, power", [(3, 1), (40, 1), (40, 4), (1000, 0.3)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, power):
    left, right = np.random.default_rng(size).uniform(0.1, 3, (2, size)) ** power
    signatures = [
        compute_weighted_minhash(deterministic_random_bits(size), weights, 4000)
        for weights in (left, right)
    ]

    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )


@pytest.mark.parametrize("partitions", [1, 12])
def test_connected_components_do_not_depend_on_partition_count(spark, partitions):
    nodes = Random(0).sample(range(-500, 500), 120)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:118]),
        tuple(nodes[118:]),
    ]
    edges_df = make_df(spark, edges, "source long, target long").repartition(partitions)
    components_df = graphs.connected_components(edges_df)

    components = (
        components_df.groupBy("component").agg({"node": "collect_set"}).collect()
    )
    assert {
        frozenset(nodes) for _, nodes in components
    } == brute_force.reference_components(edges)


def test_single_edge_uses_distributed_contraction(spark):
    docs_df = documents(
        spark,
        [(1, random_text(1, 200)), (2, replace_words(random_text(1, 200), {9: "x"}))],
    )
    with patch.object(
        graphs, "_group_leaders", wraps=graphs._group_leaders
    ) as contraction_spy:
        classes = sort_rows(find_near_duplicate_classes(docs_df))

    assert classes == [(1, 1, False), (2, 1, True)]
    assert contraction_spy.called


def test_classes_match_brute_force(spark):
    rng, texts = Random(0), []
    # Each text is an edit of an earlier one, which gives chains and pairs around the threshold.
    for seed in range(3):
        variants = [random_text(seed, 150) + " again" * 12]
        for _ in range(70):
            replacements = {
                rng.randrange(150): random_text(rng.random(), 1)
                for _ in range(rng.randrange(6))
            }
            variants.append(replace_words(rng.choice(variants), replacements))
        texts += variants
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    # With one sample per band, the LSH buckets contain many false-positive candidates.
    for config in (SimilarityConfig(), SimilarityConfig(bands=12, samples_per_band=1)):
        classes_df = find_near_duplicate_classes(documents(spark, rows), config)
        assert sort_rows(classes_df) == sort_rows(brute_force_clusters(rows))


def test_sample_corpus_matches_brute_force(spark, sample_data):
    docs = pq.read_table(f"{sample_data}/sf0.001/documents.parquet").to_pylist()
    expected = brute_force_clusters([(doc["doc_id"], doc["text"]) for doc in docs])

    assert sort_rows(
        jobs.document_classes(spark, f"{sample_data}/sf0.001")
    ) == sort_rows(expected)


def test_finds_duplicates_that_dominate_the_corpus(spark):
    near_duplicates = [
        (n, replace_words(random_text(1, 200), {n % 200: f"x{n}"} if n else {}))
        for n in range(400)
    ]
    exact_duplicates = [(n, random_text(2, 50)) for n in range(400, 800)]
    partial_overlaps = [
        (n, f"{random_text(3, 60)} {random_text(n, 30)}") for n in range(800, 1200)
    ]
    classes_df = find_near_duplicate_classes(
        documents(spark, near_duplicates + exact_duplicates + partial_overlaps)
    )

    expected = [0] * 400 + [400] * 400 + list(range(800, 1200))
    assert [row.class_id for row in classes_df.orderBy("doc_id").collect()] == expected


def test_keeps_one_row_per_class_for_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    unique_rows = [
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[2:],
        (20, long_text),
        (None, "no id"),
    ]
    duplicate_rows = [
        (1, ""),
        (4, "one"),
        (None, "ONE "),
        (None, "no id"),
        (21, replace_words(long_text, {9: "x"})),
    ]

    result_df = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows, clashing=True)
    )
    expected_df = documents(spark, unique_rows, clashing=True)
    assert result_df.dtypes == expected_df.dtypes
    assert sort_rows(result_df) == sort_rows(expected_df)


def test_empty_table(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []
