"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes. The encoder therefore never applies merges. It takes the longest matching token at
each position, checks that it is compatible with the previous token, and backtracks when no
candidate is. Failed positions are never retried, so encoding time is linear in the text length.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from readtrail.llm.corpus import sanitized_text
from readtrail.llm.tokens import CachingWordEncoder
from readtrail.llm.workers import (
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
    iter_row_slices,
)

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace classes.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Tokenizer options that this encoder does not support.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_PAIR_CACHE_SIZE = 1 << 17


@cache
def _expand_character_class(character_class: str) -> str:
    """Expand a class to code point ranges using ``tokenizers``, as Unicode versions can differ."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    members = normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    runs = groupby(enumerate(map(ord, members)), lambda entry: entry[1] - entry[0])
    return "".join(
        rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in (list(r) for _, r in runs)
    )


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map vocabulary symbols from U+0100 up to unprintable bytes. Other bytes need no mapping."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=0x100))


@dataclass(frozen=True)
class ByteBpe:
    """A serialisable byte-level BPE tokenizer definition that is sent to executors."""

    definition: str
    piece_pattern: str

    @classmethod
    def from_definition(cls, definition: str) -> Self:
        """Parse a ``tokenizers`` JSON definition. Raise ``ValueError`` if it is unsupported."""
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, _MODEL_OPTIONS))
            or any(
                any(map(token.get, _ADDED_TOKEN_OPTIONS))
                for token in config["added_tokens"]
            )
            or any(
                re.search(r"[\s.,]", token["content"])
                for token in config["added_tokens"]
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters, numbers, spaces = map(
            _expand_character_class, (r"\p{L}", r"\p{N}", r"\s")
        )
        return cls(
            definition, _PRETOKENIZER_PATTERN.format(L=letters, N=numbers, S=spaces)
        )


class BpeCodec:
    """Encoder and decoder for one tokenizer. Stores bytes as Latin-1 strings for the automaton."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        config = json.loads(tokenizer.definition)
        vocab = config["model"]["vocab"]
        symbol_to_byte = _build_symbol_to_byte_map()
        token_bytes = {
            token: symbols.translate(symbol_to_byte) for symbols, token in vocab.items()
        }
        self._added = {
            entry["content"]: entry["id"] for entry in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = re.compile(tokenizer.piece_pattern).findall

        # Map each merge pair to its rank, and each token to the (rank, left, right) of its merge.
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token: (-1, None, None)
            for token, data in token_bytes.items()
            if len(data) == 1
        }
        if len(self._origins) != 256:
            raise ValueError("the vocabulary must have a token for every byte")
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            if all(token in self._origins for token in pair) and self._stay_apart(
                *pair
            ):
                self._origins[vocab[left + right]] = (rank, *pair)
                self._ranks[pair] = rank
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self.encode_batch = CachingWordEncoder(self.encode_each)

        # Match on reversed bytes so that the automaton reports tokens by their start position.
        self._automaton = ahocorasick.Automaton()
        for token in self._origins:
            self._automaton.add_word(
                token_bytes[token][::-1], (token, len(token_bytes[token]))
            )
        self._automaton.make_automaton()

        token_bytes |= {
            token: text.encode().decode("latin-1")
            for text, token in self._added.items()
        }
        decode_table = [
            token_bytes.get(token, "") for token in range(max(token_bytes) + 2)
        ]
        self._bytes = np.frombuffer("".join(decode_table).encode("latin-1"), np.uint8)
        self._offsets = lengths_to_offsets([len(data) for data in decode_table])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE-encoding the concatenated bytes of two tokens yields the same pair.

        Undoes their merges in reverse order, tracking the two tokens adjacent to the boundary. The
        pair is incompatible if a merge across the boundary would have been applied earlier. Merges
        of equal rank are applied left to right.
        """
        next_rank = inf
        while self._ranks.get((left, right), inf) >= next_rank:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, next_rank = left_suffix, left_rank
            elif right_rank >= 0:
                right, next_rank = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> list[int]:
        reversed_bytes = piece.encode().decode("latin-1")[::-1]
        remaining = len(reversed_bytes)
        candidates = [[] for _ in range(remaining + 1)]
        for end_index, match in self._automaton.iter(reversed_bytes):
            candidates[end_index + 1].append(match)
        tokens, lengths = [], []
        while remaining:
            if candidates[remaining]:
                token, length = candidates[remaining].pop(0)
                if not tokens or self._compatible(tokens[-1], token):
                    tokens.append(token)
                    lengths.append(length)
                    remaining -= length
            else:
                tokens.pop()
                remaining += lengths.pop()
        return tokens

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece in self._pieces(part):
                    ids += self._encode_piece(piece)
        return ids

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.encode, texts))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each ID list to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._offsets) - 2
        tokens = np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        starts = self._offsets[tokens]
        lengths = self._offsets[tokens + 1] - starts
        row_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        row_bytes = to_binary_array(
            self._bytes[expand_ranges(starts, lengths)], row_offsets
        )
        return [data.decode(errors="replace") for data in row_bytes.to_pylist()]


@lru_cache(maxsize=1)
def _get_codec(tokenizer: ByteBpe) -> BpeCodec:
    """Return a cached codec, so its tables are built once per Python worker, not once per task."""
    return BpeCodec(tokenizer)


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document without a shuffle, returning ``doc_id`` and token ``ids``.

    The IDs match those of the ``tokenizers`` library. Null and empty texts yield an empty array.
    Added tokens that appear in the text map to their own ID, but no special tokens are inserted.
    With ``round_trip``, the same tasks also decode the IDs into a ``decoded`` column.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        codec = _get_codec(tokenizer)
        for row_slice, ids in codec.encode_batch(batch["text"]):
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitized_text()),
        encode_batch,
        schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown IDs are skipped.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_row_slices(batch["ids"].offsets.to_numpy()):
            texts = _get_codec(tokenizer).decode(batch["ids"][row_slice])
            yield {"doc_id": batch["doc_id"][row_slice], "text": texts}

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return map_batches(typed_df, decode_batch, "doc_id long, text string")
