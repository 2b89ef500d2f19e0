"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the document schema. Intermediate results are materialised as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from readtrail.llm.corpus import read_corpus_table, read_tokenizer
from readtrail.llm.jobs import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, trusted_documents
from readtrail.llm.line_dedup import drop_repeated_lines
from readtrail.llm.near_dedup import drop_near_duplicates
from readtrail.llm.packing import pack_documents
from readtrail.llm.quality import fit_log_ratios, filter_by_quality
from readtrail.llm.secret_scan import mask_secrets
from readtrail.sources.workspace import eager_shuffle_cleanup, materialise, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-quality documents, including null and empty texts."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of near-duplicate lines and drop documents left with no words.

    Null and empty texts, and rows with a duplicate id and text, pass through to the next stage.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Null texts count as empty."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, including encoded ones. No rows are dropped, and null texts stay null."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Null or empty texts yield only the end token."""
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return each chunk's packed position."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialise(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs
