import numpy as np
import pyarrow as pa
import pytest

from readtrail.llm.token_files import count_document_tokens, list_token_files
from tests.llm.support import table, sort_rows

SEPARATOR = 0x0102


def reference_document_spans(file_name: str, token_ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR:
            spans.append((file_name, len(spans), start, position - start, True))
            start = position + 1
    return spans + [(file_name, len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), ("<u4", 64), (">u2", 10**6)]
)
def test_block_read_matches_sequential_read(spark, tmp_path, dtype, block_tokens):
    tokens_by_file = {
        "random": np.random.default_rng(0)
        .choice([SEPARATOR, 5, 6, 7, 8], 500)
        .tolist(),
        "long": [9] * 400 + [SEPARATOR] + [9] * 200,
        "separators": [SEPARATOR] * 20,
        # These token IDs would decode as the separator if read from an odd byte offset.
        "misaligned": [0x0200, 0x0001] * 7,
        "empty": [],
    }
    for file_name, token_ids in tokens_by_file.items():
        (tmp_path / file_name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x02"
        )
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = table(
        spark, [(None, 8), ("nowhere", None)], path=pa.string(), length=pa.int64()
    )
    files_df = (
        files_df.union(files_df)
        .union(invalid_df)
        .selectExpr("*", "0 AS block", "0 AS tokens")
    )

    counts_df = count_document_tokens(files_df, SEPARATOR, dtype, block_tokens)
    expected = [
        row
        for file_name, token_ids in tokens_by_file.items()
        for row in reference_document_spans(file_name, token_ids)
    ]
    actual_df = counts_df.selectExpr(
        "substring_index(path, '/', -1)", "* EXCEPT (path)"
    )
    assert sort_rows(actual_df) == sort_rows(expected)


def test_empty_directory(spark, tmp_path):
    assert (
        count_document_tokens(
            list_token_files(spark, str(tmp_path)), SEPARATOR
        ).collect()
        == []
    )
