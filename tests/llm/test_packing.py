from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readtrail.llm.best_fit import pack_best_fit
from readtrail.llm.corpus import read_tokenizer
from readtrail.llm.jobs import PACKING_TOKENIZER
from readtrail.llm.packing import pack_documents, build_packed_sequences
from readtrail.llm.tokens import library_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table, sort_rows

FRAGMENTS = [
    *" \n\t\x1c\x85 ́'.,1AeΣİ日",
    "'s",
    " the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def make_pieces_table(spark, lengths):
    return table(spark, enumerate(lengths), size=pa.int64(), length=pa.int32())


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0)
        .lognormal(3.5, 1, 3000)
        .clip(1, 256)
        .astype(int)
        .tolist(),
        np.random.default_rng(1).integers(1, 257, 2000).tolist(),
        [1] * 3000,
        [90] * 500 + [256] * 3,
        [],
    ],
    ids=["skewed", "uniform", "tiny", "equal", "none"],
)
def test_packing_is_valid_and_as_efficient_as_sequential_best_fit(spark, lengths):
    rows = pack_best_fit(make_pieces_table(spark, lengths), 256).collect()

    assert sorted((row.size, row.length) for row in rows) == list(enumerate(lengths))
    assert count_gapless_sequences(rows, 256) <= 1.005 * count_best_fit_sequences(
        lengths, 256
    )


def test_assigns_best_fit_and_prefers_larger_piece_on_conflict(spark):
    rows = pack_best_fit(
        make_pieces_table(spark, [60, 70, 80, 28, 29, 15]), 100
    ).collect()
    first_piece_lengths = {
        row.sequence_id: row.length for row in rows if row.offset == 0
    }

    assert {
        row.length: first_piece_lengths[row.sequence_id] for row in rows if row.offset
    } == {29: 70, 28: 60, 15: 80}


def test_result_does_not_depend_on_partitioning(spark):
    lengths = np.random.default_rng(2).choice([3, 7, 7, 7, 11, 20], 400).tolist()
    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    coalesced_df, uncoalesced_df = (
        pack_best_fit(make_pieces_table(session, lengths), 32)
        for session in (spark, uncoalesced_spark)
    )
    assert sort_rows(coalesced_df) == sort_rows(uncoalesced_df)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(make_pieces_table(spark, [5, length]), 10)


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_per_word_encoding_matches_library(definition, library, text):
    ((_, ids),) = library_encoder(definition)(pa.array([text, text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids] * 2


def test_splits_only_oversized_documents_and_packs_at_assigned_offsets(
    spark, definition, library
):
    boundary_rows = [(20 + n, "the " * (62 + n)) for n in range(3)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        (4, "one"),
        (30, random_text(1, 3000)),
    ]
    token_ids_by_doc = {
        doc_id: [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    expected = [
        (doc_id, start // 64, start, len(chunk), crc32(np.array(chunk, "<u4")))
        for doc_id, _ in rows
        for start in range(0, len(token_ids_by_doc[doc_id]), 64)
        if (chunk := token_ids_by_doc[doc_id][start : start + 64])
    ]
    docs_df = documents(spark, rows, clashing=True)

    placements = pack_documents(docs_df, definition, end_id=1, capacity=64).collect()
    assert sort_rows(row[:5] for row in placements) == sort_rows(expected)
    sequences = dict(
        build_packed_sequences(docs_df, definition, 1, 64)
        .select("sequence_id", "ids")
        .collect()
    )
    assert len(sequences) == count_gapless_sequences(placements, 64)
    for row in placements:
        packed_ids = sequences[row.sequence_id][row.offset :][: row.length]
        assert packed_ids == token_ids_by_doc[row.doc_id][row.start :][: row.length]


def test_empty_table(spark, definition):
    assert (
        build_packed_sequences(documents(spark, []), definition, end_id=1).collect()
        == []
    )
