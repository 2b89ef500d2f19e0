from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from readtrail.definitions import definition
from readtrail.llm import jobs
from readtrail.llm.topk import quantise, top_inner_products
from tests.llm.support import table, sort_rows


def make_vector_table(spark, vectors: dict):
    return table(spark, vectors.items(), vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    "lists, components_per_block", [(2, 10**6), (3, 100), (9, 10**6)]
)
def test_search_matches_brute_force(spark, lists, components_per_block):
    rows = np.random.default_rng(lists).integers(-3, 4, (200, 7)).tolist()
    # Edge cases: a zero query vector, a query with mostly negative scores, mismatched dimensions,
    # very large values and many duplicate vectors.
    rows[0], rows[20], rows[40], rows[41] = [0] * 7, [-9] * 7, [5], []
    rows[60], rows[61] = [2**29 + 1, 3], [2**29 + 1, 2, 0, 0, 0, 0, 0, 8]
    vectors = dict(enumerate(rows + [[2, 1, 2, 1, 2, 1, 2]] * 100))
    vectors_df = make_vector_table(spark, vectors)

    actual_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 4, lists, components_per_block
    )
    assert sort_rows(actual_df) == sort_rows(
        brute_force_top_k(vectors, list(vectors)[::20], 4)
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_than_k_candidates(spark, size):
    vectors = dict(enumerate([[4, 4], [-5, -1], [1, -7]][:size]))
    vectors_df = make_vector_table(spark, vectors)

    expected = brute_force_top_k(vectors, list(vectors), 10)
    assert sort_rows(top_inner_products(vectors_df, vectors_df)) == sort_rows(expected)


def test_quantise_floors_values_and_drops_invalid_rows(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1]),
        (4, [nan]),
        (5, [-inf]),
        (6, [3e38]),
        (None, [1]),
    ]
    rows = [(1, [0.5, -0.0001]), (1, [0.5, -0.0001]), (7, []), *invalid_rows]
    embeddings_df = table(
        spark, rows, vec_id=pa.int32(), embedding=pa.list_(pa.float32())
    )

    assert sort_rows(
        quantise(embeddings_df.selectExpr("*", "0 AS vector", "0 AS x"))
    ) == [(1, [512, -1]), (7, [])]


def test_nearest_embeddings_matches_sql_definition(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/sf0.1/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(definition("nearest_embeddings")).fetchall()

    assert sort_rows(
        jobs.nearest_embeddings(spark, f"{sample_data}/sf0.1")
    ) == sort_rows(expected)
