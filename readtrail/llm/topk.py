"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Dimensions are assigned round-robin to a few score lists, so a row's score is the sum of its
partial scores, one per list.

1. Collect and fully score the top rows of each list. The k-th highest score is a safe cutoff.
2. Any row that reaches the cutoff has a partial score of at least ``cutoff / num_lists``. Broadcast
   that threshold and collect all partial scores that reach it. These raise the cutoff and give an
   upper bound on each row's score.
3. Compute exact scores for the rows whose upper bound still reaches the cutoff.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.workers import map_batches
from readtrail.sources.workspace import eager_shuffle_cleanup, materialise, release

# Queries are processed in blocks of about this many components to limit the broadcast size.
COMPONENTS_PER_BLOCK = 1 << 21

_QUERIES_PER_PRODUCT = 128

# Squared norm limits: below the first, scores cannot overflow; below the second, float64 is exact.
_MAX_SQUARED_LENGTH = 2**61
_EXACT_IN_DOUBLES = 2**52

_INT64_MIN = np.iinfo(np.int64).min


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector`` of ``floor(scale * x)`` per component.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough
    to overflow a score. Rows are deduplicated by ``vec_id``, keeping the greatest vector.
    """
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale}D * double(x), 2))"
    )
    return (
        embeddings.filter(
            f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_LENGTH}D"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            *named_columns(
                vector=f"max(transform(embedding, x -> floor({scale}D * double(x))))"
            )
        )
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, using float64 if inner products stay exact."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    float_matrix = matrix.astype(np.float64)
    return (
        float_matrix
        if np.square(float_matrix).sum(axis=1).max(initial=0) < _EXACT_IN_DOUBLES
        else matrix
    )


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    dtype = queries.dtype if queries.dtype == vectors.dtype else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _top_k_per_query(scores: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    """Return the k highest scores per query. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("query_id", *partition_cols).orderBy(
        F.desc("score"), "vec_id"
    )
    return scores.withColumn("rank", F.row_number().over(window)).filter(f"rank <= {k}")


class _BlockSearch:
    """Three-phase top-k search for one block of queries."""

    def __init__(
        self, vectors: DataFrame, queries: DataFrame, k: int, num_lists: int
    ) -> None:
        self.vectors = vectors
        self.k = k
        self.lists = num_lists
        self.queries = F.broadcast(queries.toDF("query_id", "query"))
        query_table = queries.toArrow()
        self.query_ids = query_table["vec_id"].to_numpy()
        self.query_matrix = _to_padded_matrix(query_table["vector"].combine_chunks())

    def _entries(
        self, get_thresholds: Callable[[np.ndarray, slice], np.ndarray]
    ) -> DataFrame:
        """Return the partial scores that reach their query's threshold, computed map-side."""
        query_ids = self.query_ids
        queries = self.query_matrix
        num_lists = self.lists

        def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            vec_ids = batch["vec_id"].to_numpy()
            matrix = _to_padded_matrix(batch["vector"])
            for list_id in range(num_lists):
                dimensions = slice(
                    list_id, min(matrix.shape[1], queries.shape[1]), num_lists
                )
                for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
                    query_slice = slice(start, start + _QUERIES_PER_PRODUCT)
                    scores = _compute_inner_products(
                        queries[query_slice, dimensions], matrix[:, dimensions]
                    )
                    scores[query_ids[query_slice, None] == vec_ids] = _INT64_MIN
                    thresholds = np.maximum(
                        get_thresholds(scores, query_slice), _INT64_MIN + 1
                    )
                    query_indices, row_indices = np.nonzero(
                        scores >= thresholds[:, None]
                    )
                    yield {
                        "query_id": query_ids[query_slice][query_indices],
                        "list": np.full(len(row_indices), list_id),
                        "vec_id": vec_ids[row_indices],
                        "score": scores[query_indices, row_indices],
                    }

        return map_batches(
            self.vectors,
            score_batch,
            "query_id long, list int, vec_id long, score long",
        )

    def _resolved(self, pairs: DataFrame) -> DataFrame:
        products = "zip_with(query, vector, (x, y) -> coalesce(x * y, 0))"
        return (
            self.vectors.join(pairs, "vec_id")
            .join(self.queries, "query_id")
            .selectExpr(
                "query_id",
                "vec_id",
                f"aggregate({products}, 0L, (x, y) -> x + y) AS score",
            )
        )

    def _cutoffs(self) -> pa.Table:
        k = self.k

        def get_kth_highest(scores: np.ndarray, _: slice) -> np.ndarray:
            kth_index = max(scores.shape[1] - k, 0)
            return np.partition(scores, kth_index)[:, kth_index]

        candidates = _top_k_per_query(self._entries(get_kth_highest), k, "list").select(
            "query_id", "vec_id"
        )
        top_k = _top_k_per_query(self._resolved(F.broadcast(candidates.distinct())), k)
        return (
            top_k.groupBy("query_id").agg(*named_columns(cutoff="min(score)")).toArrow()
        )

    def run(self) -> DataFrame:
        cutoffs = self._cutoffs()
        uniform_thresholds = -(-cutoffs["cutoff"].to_numpy() // self.lists)
        threshold_by_query = dict(
            zip(cutoffs["query_id"].to_pylist(), uniform_thresholds)
        )
        thresholds = np.array(
            [
                threshold_by_query.get(query_id, 0)
                for query_id in self.query_ids.tolist()
            ],
            np.int64,
        )
        partial_sums = materialise(
            self._entries(lambda _, query_slice: thresholds[query_slice])
            .groupBy("query_id", "vec_id")
            .agg(*named_columns(score="sum(score)", missing=f"{self.lists} - count(*)"))
        )
        spark = partial_sums.sparkSession
        query_bounds = spark.createDataFrame(
            cutoffs.append_column("threshold", pa.array(uniform_thresholds))
        )
        fully_scored = _top_k_per_query(partial_sums.filter("missing = 0"), self.k)
        raised_cutoffs = fully_scored.filter(f"rank = {self.k}").selectExpr(
            "query_id", "score AS raised"
        )
        candidates = (
            partial_sums.filter("missing > 0")
            .join(F.broadcast(query_bounds), "query_id")
            .join(F.broadcast(raised_cutoffs), "query_id", "left")
            .filter("score + missing * (threshold - 1) >= greatest(cutoff, raised)")
            .select("query_id", "vec_id")
        )
        exact_scores = self._resolved(candidates).union(
            fully_scored.select("query_id", "vec_id", "score")
        )
        top_k = materialise(
            _top_k_per_query(exact_scores, self.k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )
        release(partial_sums)
        return top_k


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_lists: int = 2,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product per query, or all if there are fewer.

    Both inputs must be outputs of ``quantise``. They are scanned several times, so materialise them
    first. The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to
    the smaller id, a query never matches its own id, and shorter vectors are zero-padded.
    """
    num_queries, num_dimensions = queries.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    num_blocks = max(
        ceil(num_queries * max(num_dimensions, k * num_lists) / components_per_block), 1
    )
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    with eager_shuffle_cleanup(vectors.sparkSession):
        query_blocks = (queries.filter(block_id == i) for i in range(num_blocks))
        return reduce(
            DataFrame.union,
            (
                _BlockSearch(vectors, block, k, num_lists).run()
                for block in query_blocks
            ),
        )
