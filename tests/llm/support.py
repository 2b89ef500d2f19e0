"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "words",
    "score",
    "kept",
    "lines",
    "numbers",
    "document",
    "fingerprint",
    "count",
    "key",
    "node",
    "length",
    "piece",
    "size",
    "_lane",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "123 456 !!!",
    "tab\tvertical\x0bfeed\x0creturn\r\nend",
    "no break 　wide  line \x1c \x85 \x00",
    "日本語のテキスト 😀 é ΣΊΣΥΦΟΣ İstanbul",
    "x" * 20_000,
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split(" ")))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    extra_columns = [
        f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing
    ]
    return docs_df.selectExpr("*", "bigint(length(text)) AS n_chars", *extra_columns)


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
