"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within k word edits if and only if suitable word deletions reduce both to the same
variant. Each line therefore emits its deletion variants as hashed join keys, and matching pairs are
verified by edit distance. Two lossless optimisations limit the cost: exact duplicates are collapsed
first, and a line that shares no segment with another is skipped, since it cannot have a match.

A line's key is its document's sort order, the hash of that document's text, and its line number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.corpus import DOCUMENT_ORDER, wrap_rows, with_updated_n_chars
from readtrail.llm.hashing import compute_fingerprints, hash_words
from readtrail.llm.neighbourhoods import (
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from readtrail.llm.workers import lists, map_batches, iter_text_slices
from readtrail.operators.lanes import get_shuffle_partitions
from readtrail.operators.skew import salted_join
from readtrail.sources.workspace import eager_shuffle_cleanup, materialise, release

MAX_EDITS = 1

# A single word is significant in shorter lines, so they are only removed as exact duplicates.
MIN_WORDS = 8

_DOCUMENT_KEY = ["document", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "number"]
_SALT_COLUMNS = "document, number"


def _fingerprint_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the line key, 128-bit ``fingerprint`` and segment ``keys`` of each non-blank line."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_text_slices(batch["text"]):
            doc_lines = pc.split_pattern(batch["text"][row_slice], b"\n")
            lines, doc_indices = (
                doc_lines.flatten(),
                doc_lines.value_parent_indices().to_numpy(),
            )
            word_hashes, offsets = hash_words(lines)
            non_blank = np.flatnonzero(np.diff(offsets))
            yield {
                **{
                    name: batch[name][row_slice].take(doc_indices[non_blank])
                    for name in _DOCUMENT_KEY
                },
                "number": non_blank
                - doc_lines.offsets.to_numpy()[doc_indices[non_blank]],
                "fingerprint": compute_fingerprints(word_hashes, offsets).take(
                    non_blank
                ),
                "keys": compute_segment_keys(
                    word_hashes, offsets, max_edits, min_words
                ).take(non_blank),
            }

    schema = "document long, text_hash long, number int, fingerprint binary, keys array<long>"
    return map_batches(
        texts.withColumn("text", F.col("text").cast("binary")),
        fingerprint_batch,
        schema,
    )


def _filter_shared_keys(df: DataFrame, salt_columns: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    shared_keys = materialise(df.groupBy("key").count().filter("count > 1"))
    return salted_join(
        df,
        shared_keys,
        "key",
        salt_columns,
        "left_semi",
        sizes=shared_keys,
        hashed=True,
    )


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy(*_DOCUMENT_KEY).agg(
        *named_columns(numbers="sort_array(collect_set(number))")
    )


def _find_candidate_lines(first_occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``line`` that shares a segment, with its line key and ``rank`` in corpus order."""
    segments = first_occurrences.select(*_LINE_KEY, F.explode("keys").alias("key"))
    candidate_numbers = _collect_line_numbers(
        _filter_shared_keys(segments, _SALT_COLUMNS)
    )
    unranked = materialise(
        texts.join(candidate_numbers.hint("shuffle_hash"), _DOCUMENT_KEY)
        .selectExpr(
            *_DOCUMENT_KEY, "numbers", r"explode(array(split(text, '\n'))) AS lines"
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "inline(transform(numbers, n -> (n, lines[n]))) AS (number, line)",
        )
        .distinct()
    )
    sorted_lines = unranked.orderBy(*_LINE_KEY)
    ranked = materialise(
        sorted_lines.withColumn("rank", F.monotonically_increasing_id())
    )
    release(unranked)
    return ranked


def _generate_candidate_pairs(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line's ``rank`` with the rank of each ``earlier`` line it must be compared with.

    Lines with the same variant and gaps are interchangeable as matches, so only the earliest is
    used. The pair count for lines that follow one template is therefore linear, not quadratic.
    """

    def emit_variants(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_text_slices(batch["line"]):
            ranks = batch["rank"][row_slice].to_numpy()
            for line_indices, keys, gaps in generate_deletion_variants(
                *hash_words(batch["line"][row_slice]), max_edits
            ):
                gap_lists = lists(
                    gaps.ravel(), np.arange(len(gaps) + 1) * gaps.shape[1]
                )
                yield {"key": keys, "gaps": gap_lists, "rank": ranks[line_indices]}

    lines = candidates.select("rank", "line").repartition(
        get_shuffle_partitions(candidates), "rank"
    )
    variants = map_batches(lines, emit_variants, "key long, gaps array<int>, rank long")
    shared_variants = materialise(_filter_shared_keys(variants, "rank"))
    earliest = shared_variants.groupBy("key", *named_columns(its_gaps="gaps")).agg(
        *named_columns(earlier="min(rank)")
    )
    return (
        salted_join(shared_variants, earliest, "key", "rank")
        .filter(f"earlier < rank AND size(array_union(gaps, its_gaps)) <= {max_edits}")
        .select("rank", "earlier")
        .distinct()
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the lines verified to be within ``max_edits`` of an earlier line."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[dict]:
        pairs = zip(
            batch["line"].cast(pa.binary()), batch["earlier_line"].cast(pa.binary())
        )
        is_match = [
            is_within_edit_distance(a.as_py().split(), b.as_py().split(), max_edits)
            for a, b in pairs
        ]
        yield {name: batch[name].filter(is_match) for name in _LINE_KEY}

    pairs = materialise(_generate_candidate_pairs(candidates, max_edits))
    earlier_lines = candidates.selectExpr("rank AS earlier", "line AS earlier_line")
    line_pairs = salted_join(pairs, earlier_lines, "earlier", "rank").join(
        candidates, "rank"
    )
    return map_batches(
        line_pairs, verify_pairs, "document long, text_hash long, number int"
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the line ``numbers`` to remove from each document that has duplicate lines."""
    lines = materialise(_fingerprint_lines(texts, max_edits, min_words))
    line_key_sql = f"struct({', '.join(_LINE_KEY)})"
    distinct_lines = materialise(
        lines.groupBy("fingerprint").agg(
            *named_columns(
                first=f"min({line_key_sql})", keys="any_value(keys)", count="count(*)"
            )
        )
    )
    repeated = distinct_lines.filter("count > 1").drop("keys")
    occurrences = salted_join(
        lines, repeated, "fingerprint", _SALT_COLUMNS, sizes=repeated, hashed=True
    )
    candidates = _find_candidate_lines(distinct_lines.select("first.*", "keys"), texts)
    exact_duplicates = occurrences.filter(f"{line_key_sql} != first").select(*_LINE_KEY)
    duplicates = materialise(
        _collect_line_numbers(
            exact_duplicates.union(_find_near_duplicate_lines(candidates, max_edits))
        )
    )
    release(lines, distinct_lines, candidates)
    return duplicates


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each ``row`` struct with its deduplicated ``text`` and removed line ``numbers``."""
    if min_words <= max_edits:
        raise ValueError("min_words must exceed max_edits")
    keyed_docs = wrap_rows(
        docs, *named_columns(document=DOCUMENT_ORDER, text_hash="xxhash64(text)")
    )
    texts = keyed_docs.select(*_DOCUMENT_KEY, "row.text").filter("text IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        duplicates = _find_duplicate_lines(texts, max_edits, min_words)
    numbers_sql = "coalesce(numbers, array())"
    retained_lines_sql = f"transform(array_except(sequence(0, size(lines) - 1), {numbers_sql}), n -> lines[n])"
    text_sql = rf"nvl2(numbers, array_join({retained_lines_sql}, '\n'), row.text)"
    return (
        keyed_docs.join(duplicates.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
        .selectExpr(
            "row", "numbers", r"nvl2(numbers, split(row.text, '\n'), NULL) AS lines"
        )
        .select("row", *named_columns(text=text_sql, numbers=numbers_sql))
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and zero-based ``removed_lines``.

    Lines are split on line feeds and compared by their words. They are ordered by ``doc_id`` (nulls
    last), then by text. A line is removed if an earlier line has the same words, or if both have at
    least ``min_words`` words and differ by at most ``max_edits`` word insertions, deletions or
    substitutions, even if the earlier line is itself removed. The cost per line grows as its word
    count to the power of ``max_edits``.

    Blank lines are always kept, and null texts stay null. Rows with the same id and text are
    treated as one document and all get the same result.
    """
    deduplicated = _remove_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_words
    )
    return deduplicated.selectExpr("row.doc_id", "text", "numbers AS removed_lines")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate lines as in ``deduplicate_lines`` and drop documents that become blank.

    All columns are preserved, and ``n_chars`` is updated.
    """
    deduplicated = _remove_duplicate_lines(docs, max_edits, min_words).filter(
        r"size(numbers) = 0 OR text RLIKE r'\S'"
    )
    updated = deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return with_updated_n_chars(updated.select("row.*"))
