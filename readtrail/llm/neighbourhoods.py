"""Hashed blocking keys that are guaranteed to match for lines within a few word edits.

Lines are passed as a flat array of word hashes plus the offsets of the line boundaries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from readtrail.llm.hashing import (
    INVERSE_BASE,
    hash_spans,
    modular_powers,
    compute_prefix_hashes,
    mix64,
)
from readtrail.llm.workers import (
    lists,
    lengths_to_offsets,
    expand_ranges,
    iter_row_slices,
)


def compute_segment_keys(
    word_hashes: np.ndarray, offsets: np.ndarray, max_edits: int, min_words: int
) -> pa.ListArray:
    """Return a few segment keys for each line.

    Two lines with at least ``min_words`` words share a key if they are within ``max_edits``. When
    the shorter line is split into ``max_edits + 1`` segments, at least one is unedited and appears
    at nearly the same position in the longer line. Each line is therefore segmented as every
    possible shorter match would be.
    """
    num_segments = max_edits + 1
    cases = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    length_diff, segment, shift = np.array(cases).T
    is_valid = np.diff(offsets)[:, None] - length_diff >= max(min_words, num_segments)
    line_indices, case_indices = np.nonzero(is_valid)
    length, segment, line_start = (
        np.diff(offsets)[line_indices] - length_diff[case_indices],
        segment[case_indices],
        offsets[line_indices],
    )
    starts, ends = (
        line_start + shift[case_indices] + length * bound // num_segments
        for bound in (segment, segment + 1)
    )
    keys = hash_spans(word_hashes, starts, ends) + (
        length * num_segments + segment
    ).astype(np.uint64)
    return lists(keys.view(np.int64), lengths_to_offsets(is_valid.sum(axis=1)))


def generate_deletion_variants(
    word_hashes: np.ndarray, offsets: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (line indices, variant hashes, gaps) batches for all deletions of up to ``max_edits`` words.

    A gap encodes where a word is missing from the variant; gaps at the same position are numbered
    consecutively. When two lines share a variant, a gap in only one is an insertion or deletion,
    and a gap in both is one substitution. Each hash is computed from prefix sums in constant time,
    regardless of line length.
    """
    prefix_sums = compute_prefix_hashes(word_hashes)
    inverse_powers = modular_powers(INVERSE_BASE, len(word_hashes) + 1)

    def expand_variants(
        line_indices: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        gaps: np.ndarray,
    ) -> Iterator:
        num_deletions = gaps.shape[1]
        origin = offsets[line_indices] + num_deletions
        end = offsets[line_indices + 1]
        yield line_indices, mix64(
            prefix_hash
            + (prefix_sums[end] - prefix_sums[suffix_start]) * inverse_powers[origin]
        ).view(np.int64), gaps
        suffix_lengths = end - suffix_start
        for row_slice in (
            iter_row_slices(lengths_to_offsets(suffix_lengths))
            if num_deletions < max_edits
            else ()
        ):
            parents = np.repeat(
                np.arange(row_slice.start, row_slice.stop), suffix_lengths[row_slice]
            )
            deleted = expand_ranges(suffix_start[row_slice], suffix_lengths[row_slice])
            gap = np.maximum(
                (deleted - origin[parents]) * max_edits,
                gaps[parents].max(axis=1, initial=-1) + 1,
            )
            next_prefix_hash = (
                prefix_hash[parents]
                + (prefix_sums[deleted] - prefix_sums[suffix_start[parents]])
                * inverse_powers[origin[parents]]
            )
            yield from expand_variants(
                line_indices[parents],
                deleted + 1,
                next_prefix_hash,
                np.column_stack([gaps[parents], gap]),
            )

    num_lines = len(offsets) - 1
    initial_hashes = np.zeros(num_lines, np.uint64)
    initial_gaps = np.zeros((num_lines, 0), np.int64)
    return expand_variants(
        np.arange(num_lines), offsets[:-1], initial_hashes, initial_gaps
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None:
        return abs(len(left) - len(right)) <= max_edits
    suffix_pairs = (
        (left[mismatch_index + a :], right[mismatch_index + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )
