"""Helpers for running array code on executors: shipping the library and limiting batch sizes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readtrail.sources import files
from readtrail.sources.workspace import get_scratch_folder

# Array code allocates temporaries many times its input size, so input is sliced to this size.
SLICE_BYTES = 1 << 19


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


_shipped_contexts: set[SparkContext] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, uploading it once per application."""
    if spark.sparkContext not in _shipped_contexts:
        path = f"{get_scratch_folder(spark)}/readtrail-{uuid4().hex}.zip"
        files.create_file(spark, path, _build_library_archive())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over non-empty Arrow batches. It yields output batches as column dicts."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of ``values`` between consecutive ``offsets`` into one binary element each."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of each range into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_slices(
    offsets: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole rows, each holding about ``target_size`` elements."""
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (
        slice(*bounds)
        for bounds in pairwise([*slice_starts.tolist(), len(offsets) - 1])
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each holding about ``target_bytes`` bytes."""
    return iter_row_slices(flatten_bytes(texts)[1], target_bytes)
