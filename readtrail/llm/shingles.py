"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, too many to shuffle one row each. Instead,
texts are partitioned into blocks and shingle hashes into ranges. Each block sends one packed
request per range, holding its distinct shingles in that range and their local document frequencies.
Each range sums the counts and responds with the global frequencies in request order. This avoids
skew: even the most frequent shingle costs only one entry per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.llm.hashing import hash_spans, hash_words
from readtrail.llm.workers import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    ship_library,
    iter_text_slices,
)
from readtrail.operators.lanes import get_shuffle_partitions

_BLOCK_BYTES = 4 << 20

# A range holds about a million shingles, so this many hash bytes are enough to distinguish them.
_SHUFFLED_HASH_BYTES = 6


@dataclass(frozen=True)
class WeightedText:
    """A text's distinct ``shingles``, ascending, with their weights and document frequencies."""

    node: int
    shingles: np.ndarray
    weights: np.ndarray
    frequencies: np.ndarray


class _ShingleBlock:
    """Shingle postings for the texts in one block, sorted by text and hash."""

    def __init__(self, rows: pa.Table, shingle_words: int) -> None:
        node_rows = rows.filter(rows["text"].is_null())
        text_rows = rows.filter(rows["text"].is_valid())
        texts = text_rows["text"].take(
            pc.index_in(node_rows["fingerprint"], text_rows["fingerprint"])
        )
        texts = texts.combine_chunks()
        hashes = [np.zeros(0, np.uint64)]
        text_indices = [np.zeros(0, np.int64)]
        for text_slice in iter_text_slices(texts):
            word_hashes, offsets = hash_words(pc.utf8_lower(texts[text_slice]))
            widths = np.minimum(np.diff(offsets), shingle_words)
            counts = np.diff(offsets) - np.maximum(widths - 1, 0)
            starts = expand_ranges(offsets[:-1], counts)
            hashes.append(
                hash_spans(word_hashes, starts, starts + np.repeat(widths, counts))
            )
            text_indices.append(
                np.repeat(np.arange(text_slice.start, text_slice.stop), counts)
            )
        self.nodes = node_rows["node"].to_pylist()
        self.vocabulary, vocab_indices = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        occurrences = np.concatenate(text_indices) << 32 | vocab_indices
        postings, self.counts = np.unique(occurrences, return_counts=True)
        self.owners = postings >> 32
        self.entries = postings & 0xFFFFFFFF


def _build_frequency_requests(
    block_id: int, block: _ShingleBlock, num_ranges: int
) -> pa.Table:
    range_ids = ((block.vocabulary >> 32) * np.uint64(num_ranges) >> 32).astype(
        np.int64
    )
    bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=num_ranges))
    low_bytes = (
        block.vocabulary.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
    )
    columns = {
        "range": range_ids[bounds[:-1]],
        "asker": np.full(len(bounds) - 1, block_id),
        "shingles": to_binary_array(low_bytes, bounds),
        "counts": to_binary_array(np.bincount(block.entries).astype("<f4"), bounds),
    }
    return pa.table(columns)


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    low_bytes, offsets = flatten_bytes(questions["shingles"].combine_chunks())
    shingles = np.pad(
        low_bytes.reshape(-1, _SHUFFLED_HASH_BYTES),
        ((0, 0), (0, 8 - _SHUFFLED_HASH_BYTES)),
    )
    _, vocab_indices = np.unique(shingles.view("<u8").ravel(), return_inverse=True)
    totals = np.bincount(
        vocab_indices,
        flatten_bytes(questions["counts"].combine_chunks())[0].view("<f4"),
    )
    packed_totals = to_binary_array(
        totals.astype("<f4")[vocab_indices], offsets // _SHUFFLED_HASH_BYTES
    )
    return questions.select(["asker", "range"]).append_column("totals", packed_totals)


def _iter_weighted_texts(
    block: _ShingleBlock, responses: pa.Table, corpus_size: int
) -> Iterator[WeightedText]:
    totals = flatten_bytes(responses.sort_by("range")["totals"].combine_chunks())[
        0
    ].view("<f4")
    frequencies = totals[block.entries].astype(np.float64)
    idf = 1 + np.log(corpus_size / frequencies) / log(max(corpus_size, 2))
    weights = ((1 + np.log(block.counts)) * idf).astype(np.float32)
    shingles = block.vocabulary[block.entries]
    bounds = lengths_to_offsets(np.bincount(block.owners, minlength=len(block.nodes)))
    for node, span in zip(block.nodes, map(slice, bounds[:-1], bounds[1:])):
        yield WeightedText(node, shingles[span], weights[span], frequencies[span])


def map_weighted_texts(
    texts: DataFrame,
    distinct_texts: DataFrame,
    shingle_words: int,
    func: Callable[[Iterator[WeightedText]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the TF-IDF weighted distinct texts of a corpus, one block at a time.

    ``texts`` has each ``document`` with its ``text`` and the text's ``fingerprint``.
    ``distinct_texts`` has one row per fingerprint, with a representative document, its size in
    ``bytes`` and its ``node`` id.

    A shingle with term frequency tf and document frequency df among N distinct texts has weight
    ``(1 + ln tf) * (1 + log_N(N / df))``. Using base N keeps the IDF factor between 1 and 2. With
    a fixed base, the similarity of near-duplicates would keep falling as their number grows.
    """
    ship_library(texts.sparkSession)
    corpus_size, total_bytes = distinct_texts.selectExpr(
        "count(*)", "coalesce(sum(bytes * count), 0)"
    ).first()
    num_blocks = max(ceil(total_bytes / _BLOCK_BYTES), get_shuffle_partitions(texts))
    block_id = F.pmod(F.xxhash64("document", "fingerprint"), F.lit(num_blocks)).alias(
        "block"
    )
    # Both passes reuse the same shuffle output for these rows.
    by_block = (
        texts.select(block_id, "fingerprint", "text")
        .unionByName(
            distinct_texts.select(block_id, "fingerprint", "node"),
            allowMissingColumns=True,
        )
        .groupBy("block")
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            rows["block"][0].as_py(), _ShingleBlock(rows, shingle_words), num_blocks
        )

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return func(
            _iter_weighted_texts(
                _ShingleBlock(rows, shingle_words), responses, corpus_size
            )
        )

    responses = (
        by_block.applyInArrow(
            build_requests, "range long, asker long, shingles binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(
            _build_frequency_responses, "asker long, range long, totals binary"
        )
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        process_block, schema
    )
