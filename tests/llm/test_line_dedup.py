from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readtrail.llm import line_dedup
from readtrail.llm.hashing import hash_words
from readtrail.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from readtrail.llm.neighbourhoods import (
    generate_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from readtrail.sources.workspace import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    sort_rows,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_word != right_word),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_words: int
) -> list[tuple]:
    def is_duplicate(words: list, other: list) -> bool:
        max_distance = max_edits if min(len(words), len(other)) >= min_words else 0
        return (
            abs(len(words) - len(other)) <= max_distance
            and edit_distance(words, other) <= max_distance
        )

    seen_lines, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_number, words in enumerate(map(str.split, lines)):
            if words and any(is_duplicate(words, other) for other in seen_lines):
                removed.append(line_number)
            seen_lines.append(words)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result.append((doc_id, deduplicated_text, removed))
    return result


LINES = st.lists(st.sampled_from("abc"), min_size=4, max_size=8)


@settings(max_examples=600, deadline=None)
@given(one=LINES, other=LINES, edits=st.integers(0, 3))
def test_keys_match_iff_lines_are_within_edit_distance(one, other, edits):
    hashed = hash_words(pa.array([" ".join(one), " ".join(other)]))
    variants = [], []
    for batch in generate_deletion_variants(*hashed, edits):
        for line_index, key, gaps in zip(*batch):
            variants[line_index].append((key, set(gaps)))
    keys_match = any(
        a == b and len(x | y) <= edits for a, x in variants[0] for b, y in variants[1]
    )
    segments, other_segments = map(
        set, compute_segment_keys(*hashed, edits, 4).to_pylist()
    )

    is_near_duplicate = edit_distance(one, other) <= edits
    assert keys_match == is_within_edit_distance(one, other, edits) == is_near_duplicate
    assert segments & other_segments or not is_near_duplicate


@pytest.mark.parametrize("max_edits, alphabet", [(1, "abc"), (2, "abcde")])
def test_line_dedup_matches_brute_force(spark, max_edits, alphabet):
    rng = Random(max_edits)

    def random_line() -> str:
        return rng.choice([" ", "\t "]).join(rng.choices(alphabet, k=rng.randrange(9)))

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(6)))
        for doc_id in rng.sample(range(-50, 50), 70)
    ]
    result_df = deduplicate_lines(documents(spark, rows), max_edits, min_words=4)
    assert sort_rows(result_df) == sort_rows(brute_force_line_dedup(rows, max_edits, 4))


def test_keeps_first_occurrence_of_templated_and_boilerplate_lines(spark):
    rows = [
        (
            n,
            f"Posted by user{n} in the general forum on Monday\n{random_text(n, 9)}\nHome",
        )
        for n in range(900)
    ]
    result_df = deduplicate_lines(documents(spark, rows), max_edits=1)

    expected = [
        (*rows[0], []),
        *((n, random_text(n, 9), [0, 2]) for n in range(1, 900)),
    ]
    assert sort_rows(result_df) == sort_rows(expected)


def test_hot_keys_use_semi_join_instead_of_outer_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        line_dedup, "materialise", lambda df: df.explain() or materialise(df)
    )
    # The forum lines are synthetic test data.
    rows = [
        (n, f"Posted by user{n} in the general forum on Monday") for n in range(200)
    ]
    assert [
        row.doc_id for row in drop_repeated_lines(documents(spark, rows)).collect()
    ] == [0]
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans and "LeftOuter" not in plans


def test_preserves_columns_for_edge_case_rows(spark):
    long_line = random_text(1, 60_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_line),
        (30, random_text(2, 20)),
        (30, random_text(2, 20)),
        (31, ""),
    ]
    rows_with_duplicates = [
        (21, f"{replace_words(long_line, {40_000: 'x'})}\nown"),
        (22, "one\n\n"),
        (None, "two  words\nlast"),
    ]
    deduplicated_rows = [(21, "own"), (None, "last")]

    result_df = drop_repeated_lines(
        documents(spark, unchanged_rows + rows_with_duplicates, clashing=True)
    )
    expected_df = documents(spark, unchanged_rows + deduplicated_rows, clashing=True)
    assert result_df.dtypes == expected_df.dtypes
    assert sort_rows(result_df) == sort_rows(expected_df)


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
