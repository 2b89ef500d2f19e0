"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Identical texts are collapsed into one node. Nodes whose signatures match on a whole band share a
bucket. Two nodes in a bucket are linked if their exact weighted Jaccard similarity reaches the
threshold, and the connected components form the near-duplicate classes. To avoid all-pairs
comparison, a bucket's members are compared with one pivot, and further pivots are sampled only
while the bucket spans multiple components. The result is the same as verifying every pair in every
bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.corpus import DOCUMENT_ORDER, wrap_rows, sanitized_text
from readtrail.llm.hashing import mix64
from readtrail.llm.shingles import WeightedText, map_weighted_texts
from readtrail.llm.weighted_minhash import (
    compute_band_keys,
    common_weight,
    compute_weighted_minhash,
)
from readtrail.llm.workers import arrow_schema, map_batches
from readtrail.operators.graphs import connected_components
from readtrail.operators.skew import salted_join
from readtrail.sources.workspace import eager_shuffle_cleanup, materialise, release

_SKETCH_SCHEMA = """
    node long, total double, shared double, profile array<double>, shingles binary, weights binary,
    buckets array<long>
"""

# A profile is a histogram of a text's shared weight, binned by document frequency so that the
# shingles of a copied passage fall into the same bin.
_PROFILE_PARTS = 32

# Factor by which the number of pivots sampled per bucket grows with each pass after the first.
_PIVOT_GROWTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The default bands miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5

    @property
    def least(self) -> float:
        """The threshold minus a tolerance for rounding the weights to single precision."""
        return self.threshold * (1 - 1e-7)


def _sketch_text(text: WeightedText, config: SimilarityConfig) -> dict | None:
    """Return a text's LSH buckets and shared weights, or None if it shares too little to match.

    Shingles unique to this text are sampled as a single feature with their total weight, which
    leaves all similarities unchanged.
    """
    is_shared = text.frequencies > 1
    shingles = text.shingles[is_shared]
    weights = text.weights[is_shared]
    total_weight = text.weights.sum(dtype=float)
    shared_weight = weights.sum(dtype=float)
    if not shared_weight or shared_weight < config.least * total_weight:
        return None
    features = shingles, weights
    if not is_shared.all():
        unique_feature = mix64(text.shingles[~is_shared][:1])
        features = np.append(shingles, unique_feature), np.append(
            weights, total_weight - shared_weight
        )
    signature = compute_weighted_minhash(
        *features, config.bands * config.samples_per_band
    )
    bins = mix64(text.frequencies[is_shared].astype(np.uint64)) % _PROFILE_PARTS
    return {
        "node": text.node,
        "total": total_weight,
        "shared": shared_weight,
        "profile": np.bincount(bins.astype(int), weights, _PROFILE_PARTS),
        "shingles": shingles.tobytes(),
        "weights": weights.tobytes(),
        "buckets": compute_band_keys(signature, config.bands),
    }


def _compute_sketches(
    texts: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    schema = arrow_schema(_SKETCH_SCHEMA)

    def sketch_block(block: Iterator[WeightedText]) -> pa.Table:
        sketches = (_sketch_text(text, config) for text in block)
        return pa.Table.from_pylist(list(filter(None, sketches)), schema)

    return map_weighted_texts(
        texts, distinct_texts, config.shingle_words, sketch_block, _SKETCH_SCHEMA
    )


def _find_verified_edges(
    members: DataFrame,
    pivots: DataFrame,
    bucket_sizes: DataFrame,
    sketches: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return edges between the components of member-pivot pairs that reach the threshold.

    The overlap of two texts is bounded by the smaller of their shared weights, both overall and per
    ``profile`` bin where available. These bounds prune most pairs before any weights are shuffled.
    """

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[dict]:
        dtypes = {
            "shingles": "u8",
            "weights": "f4",
            "its_shingles": "u8",
            "its_weights": "f4",
        }
        columns = [
            [np.frombuffer(value.as_py(), dtypes[name]) for value in batch[name]]
            for name in dtypes
        ]
        overlap = np.array(list(map(common_weight, *columns)))
        is_similar = overlap >= threshold * (batch["both"].to_numpy() - overlap)
        yield {name: batch[name].filter(is_similar) for name in ("source", "target")}

    total_weight_sql = "total + pivot.total"
    bin_minima_sql = "zip_with(profile, pivot.profile, (a, b) -> least(a, b))"
    min_overlap_sql = f"{threshold / (1 + threshold)!r}D * ({total_weight_sql})"
    pair_columns = named_columns(
        other="pivot.node",
        source="component",
        target="pivot.component",
        both=total_weight_sql,
    )
    pairs = materialise(
        salted_join(
            members,
            pivots.select("bucket", "pivot"),
            "bucket",
            "node",
            sizes=bucket_sizes,
        )
        .filter("component != pivot.component AND NOT (is_pivot AND node < pivot.node)")
        .filter(f"least(shared, pivot.shared) >= {min_overlap_sql}")
        .filter(
            f"profile IS NULL OR aggregate({bin_minima_sql}, 0D, (a, b) -> a + b) >= {min_overlap_sql}"
        )
        .select("node", *pair_columns)
        .distinct()
    )
    weights = sketches.select("node", "shingles", "weights")
    pairs_with_weights = salted_join(
        pairs.join(weights, "node"),
        weights.toDF("other", "its_shingles", "its_weights"),
        "other",
        "node",
        sizes=pairs.groupBy("other").count(),
    )
    return map_batches(pairs_with_weights, verify_pairs, "source long, target long")


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    Each has its member ``count``, its ``largest`` component and the number of ``others`` outside it.
    """
    aggregates = named_columns(
        count="sum(size)",
        largest="max_by(component, size)",
        others="sum(size) - max(size)",
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        *named_columns(size="count(*)")
    )
    return component_sizes.groupBy("bucket").agg(*aggregates).filter("others > 0")


def _with_pivots(
    members: DataFrame,
    bucket_sizes: DataFrame,
    sketches: DataFrame,
    pivots_per_bucket: int,
) -> DataFrame:
    """Return the members of multi-component buckets with ``is_pivot`` and ``profile`` added.

    About ``pivots_per_bucket`` pivots are sampled from outside each bucket's largest component.
    """
    uniform_hash_sql = f"pmod(xxhash64(node), {2**53}L) / {2**53}D"
    return (
        salted_join(members, bucket_sizes, "bucket", "node", sizes=bucket_sizes)
        .join(sketches.select("node", "profile"), "node")
        .selectExpr(
            *members.columns,
            f"component != largest AND {uniform_hash_sql} * others < {pivots_per_bucket}D AS is_pivot",
            "profile",
        )
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    component_mapping = connected_components(edges).toDF("component", "merged")
    relabelled = salted_join(labels, component_mapping, "component", "node", "left")
    return materialise(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def _find_connected_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``sketches``."""
    labels = sketches.selectExpr("node", "node AS component")
    bucket_entries = sketches.selectExpr(
        "explode(buckets) AS bucket", "node", "total", "shared"
    )
    members = bucket_entries.selectExpr(
        "*",
        "node AS component",
        "false AS is_pivot",
        "cast(NULL AS array<double>) AS profile",
    )
    # Start from the member with the least unique content, the most likely source of the others.
    pivot_sql = (
        "struct(shared / total AS centrality, node, total, shared, component, profile)"
    )
    buckets = members.groupBy("bucket").agg(
        *named_columns(pivot=f"max({pivot_sql})", count="count(*)")
    )
    pivots = bucket_sizes = materialise(buckets.filter("count > 1"))
    pivots_per_bucket, max_unmerged = 1, inf
    while True:
        labels = _merge_components(
            labels,
            _find_verified_edges(members, pivots, bucket_sizes, sketches, threshold),
        )
        if max_unmerged <= pivots_per_bucket:
            return labels
        # Remove each pivot from its bucket, as it has been compared with every member.
        members = materialise(
            members.select(*bucket_entries.columns)
            .join(
                pivots.select("bucket", "pivot.node"), ["bucket", "node"], "left_anti"
            )
            .join(labels, "node")
        )
        bucket_sizes = materialise(_find_multi_component_buckets(members))
        (max_unmerged,) = bucket_sizes.agg(F.max("others")).first()
        if not max_unmerged:
            return labels
        pivots_per_bucket *= _PIVOT_GROWTH
        members = materialise(
            _with_pivots(members, bucket_sizes, sketches, pivots_per_bucket)
        )
        pivots = members.filter("is_pivot").select(
            "bucket", *named_columns(pivot=pivot_sql)
        )


def _identity_columns() -> list[Column]:
    fingerprint = F.unhex(F.left(F.sha2(sanitized_text(), 256), F.lit(32)))
    return named_columns(document=DOCUMENT_ORDER, fingerprint=fingerprint)


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row keys, distinct texts with their components, and each component's first document."""
    with eager_shuffle_cleanup(docs.sparkSession):
        text_size = F.octet_length(sanitized_text()).alias("bytes")
        row_keys = materialise(
            docs.select(F.col("doc_id").cast("long"), *_identity_columns(), text_size)
        )
        min_columns = (
            F.min(name).alias(name) for name in ("document", "doc_id", "bytes")
        )
        distinct_texts = materialise(
            row_keys.groupBy("fingerprint")
            .agg(*min_columns, *named_columns(count="count(*)"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        keyed_texts = docs.select(*_identity_columns(), sanitized_text())
        sketches = materialise(_compute_sketches(keyed_texts, distinct_texts, config))
        clustered_texts = materialise(
            distinct_texts.join(
                _find_connected_components(sketches, config.least), "node", "left"
            ).withColumn("component", F.coalesce("component", "node"))
        )
        release(distinct_texts, sketches)
    first_doc_sql = "min(struct(document, fingerprint, doc_id))"
    return (
        row_keys,
        clustered_texts,
        clustered_texts.groupBy("component").agg(*named_columns(first=first_doc_sql)),
    )


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and whether it ``is_duplicate`` of an earlier one.

    ``class_id`` is the smallest ``doc_id`` in the class (nulls last). Words are split on ASCII
    whitespace and compared in lower case. A text shorter than the shingle size becomes a single
    shingle. Null text is treated as empty, and texts without words only match identical texts.
    Rows with the same id and text get the same result.
    """
    row_keys, clustered_texts, representatives = _cluster_documents(docs, config)
    members = clustered_texts.select("fingerprint", "component")
    classes = salted_join(members, representatives, "component", "fingerprint")
    return salted_join(
        row_keys, classes, "fingerprint", "document", sizes=clustered_texts
    ).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "document != first.document OR fingerprint != first.fingerprint AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each class from ``find_near_duplicate_classes``, columns unchanged."""
    _, _, representatives = _cluster_documents(docs, config)
    join_keys = ["document", "fingerprint"]
    representative_keys = representatives.select(
        "first.document", "first.fingerprint"
    ).hint("shuffle_hash")
    retained_docs = wrap_rows(docs, *_identity_columns()).join(
        representative_keys, join_keys, "left_semi"
    )
    return retained_docs.dropDuplicates(join_keys).select("row.*")
