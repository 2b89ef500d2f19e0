"""Corpus table readers and document helpers shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.sources.tables import table_path

# SQL sort key for documents: by ID, with nulls last.
DOCUMENT_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1}L)"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The definition is serialised with the task closure, so executors do not need the file.
    """
    with open(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name),
        encoding="utf-8",
    ) as file:
        return file.read()


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct next to ``columns``, avoiding name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def with_updated_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after ``text`` has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
