"""Vectorised 64-bit hashing of words and word spans."""

import numpy as np
import pyarrow as pa

from readtrail.llm.workers import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
BASE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def deterministic_random_bits(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and runs."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * BASE)


def modular_powers(base: np.uint64, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 0 to ``count - 1``, modulo 2**64."""
    factors = np.full(count, base)
    factors[:1] = 1
    return np.cumprod(factors)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([np.uint64(0)], np.cumsum(values)))[offsets])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and per-text offsets into them.

    Words are read in 8-byte chunks, and each chunk is mixed with the number of bytes remaining.
    """
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    word_starts, word_ends = (
        np.flatnonzero(in_word & ~mask)
        for mask in (continues_word[:-1], continues_word[1:])
    )
    chunk_counts = ((word_ends - word_starts) >> 3) + 1
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(
        word_starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + np.arange(0, 8 * chunk_offsets[-1], 8)
    remaining_bytes = (np.repeat(word_ends, chunk_counts) - chunk_starts).view(
        np.uint64
    )
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunks = uint64_view[chunk_starts] << 8 * (7 - np.minimum(remaining_bytes, 7))
    hashes = _segment_sums(mix64(chunks + (remaining_bytes + 1) * BASE), chunk_offsets)
    return hashes, np.searchsorted(word_starts, offsets)


def compute_fingerprints(word_hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 16-byte fingerprint of each text's word sequence."""
    lengths = np.diff(offsets)
    positions = expand_ranges(np.ones_like(lengths), lengths).view(np.uint64)
    hashes = [
        _segment_sums(mix64(word_hashes + positions * factor), offsets)
        for factor in _MULTIPLIERS
    ]
    return to_binary_array(np.column_stack(hashes), np.arange(len(offsets)))


def compute_prefix_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of the words, starting with the empty prefix."""
    return np.concatenate(
        (
            [np.uint64(0)],
            np.cumsum(word_hashes * modular_powers(BASE, len(word_hashes))),
        )
    )


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent hash of each word span ``[start, end)``."""
    prefix_sums = compute_prefix_hashes(word_hashes)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * modular_powers(INVERSE_BASE, len(prefix_sums))[starts]
    )
