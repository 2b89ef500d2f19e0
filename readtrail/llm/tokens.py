"""Tokenize batches of texts, using a cache to encode each distinct word only once."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from readtrail.llm.workers import (
    to_binary_array,
    flatten_bytes,
    lists,
    iter_text_slices,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 4096
_REMEMBERED_WORDS = 1_500_000

# Lookup table of UTF-8 lead bytes that cannot start a whitespace character. All non-ASCII
# whitespace starts with one of the four excluded bytes.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a word's leading space and before its trailing newline, comma or period.

    The split is lossless: whitespace stays in the pieces. Also returns the index of each text's
    first piece.
    """
    data, offsets = flatten_bytes(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (before == 0x20) & _IS_NON_SPACE_LEAD_BYTE[after]
    # A text's trailing space is not the leading space of the next text's first word.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (before > 0x20) & (before < 0x7F) & (after == 0x0A)
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == 0x2C) | (after == 0x2E))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )


class CachingWordEncoder:
    """Word-level encoder with a bounded cache that calls ``encode`` only on cache misses.

    The result is exact for tokenizers whose tokens never extend from a word into the following
    whitespace, comma or period, and include at most one space before the word.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._encode = encode
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def _look_up(self, parts: list[pa.Array]) -> tuple[pa.ListArray, pa.Array]:
        """Return a lookup table of token id lists and the table index of each word in ``parts``."""
        cached_words, ids = (column.combine_chunks() for column in self._known.columns)
        dict_array = (
            pa.chunked_array([cached_words, *parts])
            .dictionary_encode()
            .combine_chunks()
        )
        batch_starts = range(
            len(cached_words), len(dict_array.dictionary), _WORDS_PER_CALL
        )
        uncached_batches = (
            np.asarray(dict_array.dictionary.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        )
        ids = pa.concat_arrays(
            [
                ids,
                *(
                    pa.array(self._encode(batch.tolist()), _TOKEN_IDS_TYPE)
                    for batch in uncached_batches
                ),
            ]
        )
        self._known = pa.table({"word": dict_array.dictionary, "ids": ids})[
            :_REMEMBERED_WORDS
        ]
        return ids, dict_array.indices[len(cached_words) :]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield row slices of ``texts`` with their token ids. The texts must be non-null."""
        parts = [
            (row_slice, *_split_into_words(texts[row_slice]))
            for row_slice in iter_text_slices(texts)
        ]
        lookup_table, indices = self._look_up([words for _, words, _ in parts])
        for row_slice, words, word_offsets in parts:
            ids = lookup_table.take(indices[: len(words)])
            indices = indices[len(words) :]
            yield row_slice, lists(ids.values, ids.offsets.to_numpy()[word_offsets])


@lru_cache(maxsize=1)
def library_encoder(
    definition: str, special_as_text: bool = False
) -> CachingWordEncoder:
    """Return an encoder backed by the ``tokenizers`` library that adds no special tokens.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """
    # Each task has one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text

    def encode(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return CachingWordEncoder(encode)


def append_end_tokens(
    token_ids: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids with ``end_id`` after each document, and the lengths including it."""
    lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    return (
        np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id),
        lengths + 1,
    )
