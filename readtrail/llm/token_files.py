"""Count tokens per document in flat token files that have no index.

These files contain only fixed-width token ids, with a separator id after each document. Tasks scan
fixed-size blocks for separators, regardless of document boundaries. A prefix scan over one summary
row per block then gives each block's number of preceding documents and its first document's start.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.storage import open_file
from readtrail.llm.workers import map_batches
from readtrail.sources.workspace import materialise

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 4


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a folder or glob without opening them."""
    return spark.read.load(pattern, "binaryFile").select("path", "length")


def _find_document_boundaries(
    blocks: DataFrame, separator: int, token_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return document start and end offsets per block. A block's first start offset is null."""

    def scan_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, block, file_tokens in zip(*batch.to_pydict().values()):
            start = block * block_tokens
            stop = min((block + 1) * block_tokens, file_tokens)
            with open_file(path) as file:
                data = file.read_at(
                    (stop - start) * token_dtype.itemsize, start * token_dtype.itemsize
                )
            is_separator = np.frombuffer(data, token_dtype) == separator
            ends = start + np.flatnonzero(is_separator)
            if stop == file_tokens and not is_separator[-1]:
                ends = np.append(ends, stop)
            doc_indices = np.arange(len(ends))
            yield {
                "path": pa.repeat(path, len(ends)),
                "block": np.full(len(ends), block),
                "number": doc_indices,
                "start": pa.array(np.roll(ends, 1) + 1, mask=doc_indices == 0),
                "end": ends,
                "terminated": ends < file_tokens,
            }

    schema = (
        "path string, block long, number long, start long, end long, terminated boolean"
    )
    return map_batches(blocks, scan_blocks, schema)


def count_document_tokens(
    token_files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files listed by ``path`` and ``length``.

    Token ids are read as ``dtype``. Each output row has the ``path``, the zero-based ``document``
    index within the file, its ``start`` offset and ``n_tokens``, excluding the separator.
    Consecutive separators delimit an empty document. Ids after the last separator form a document
    with ``terminated`` set to false. Trailing bytes that do not form a full id are ignored, as are
    empty files and null or duplicate input rows.
    """
    token_dtype = np.dtype(dtype)
    blocks = materialise(
        token_files.selectExpr("path", f"length DIV {token_dtype.itemsize} AS tokens")
        .filter("path IS NOT NULL AND tokens > 0")
        .distinct()
        .selectExpr(
            "path",
            f"explode(sequence(0L, (tokens - 1) DIV {block_tokens})) AS block",
            "tokens",
        )
    )
    num_tasks = max(
        ceil(blocks.count() * block_tokens / (_BLOCKS_PER_TASK * BLOCK_TOKENS)), 1
    )
    boundaries = materialise(
        _find_document_boundaries(
            blocks.repartition(num_tasks), separator, token_dtype, block_tokens
        )
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        boundaries.groupBy("path", "block")
        .agg(*named_columns(documents="count(*)", next_start="max(end) + 1"))
        .select(
            "path",
            "block",
            F.sum("documents").over(preceding_blocks).alias("documents_before"),
            F.max("next_start").over(preceding_blocks).alias("open_start"),
        )
    )
    start_expr = "coalesce(start, open_start, 0)"
    return boundaries.join(block_offsets, ["path", "block"]).select(
        "path",
        *named_columns(
            document="coalesce(documents_before, 0) + number", start=start_expr
        ),
        *named_columns(n_tokens=f"end - {start_expr}"),
        "terminated",
    )
