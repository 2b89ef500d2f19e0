"""Jobs that run the corpus operators on full tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.functions.expressions import named_columns
from readtrail.llm.bpe import ByteBpe, encode_documents
from readtrail.llm.corpus import read_corpus_table, read_tokenizer
from readtrail.llm.language import fit_language_model, identify_languages
from readtrail.llm.line_dedup import deduplicate_lines
from readtrail.llm.near_dedup import find_near_duplicate_classes
from readtrail.llm.packing import pack_documents
from readtrail.llm.quality import fit_log_ratios, score_quality
from readtrail.llm.secret_scan import SECRET_PATTERNS, find_secrets
from readtrail.llm.topk import quantise, top_inner_products
from readtrail.sources.workspace import materialise

BYTE_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer for training sequences, and the token ID appended to each document.
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents marked as high quality in the ``labels`` table."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vectors = materialise(quantise(read_corpus_table(spark, data_dir, "embeddings")))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word from each document."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def document_placements(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's placement."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus spans of all findings."""

    def format_spans(findings_col: str) -> str:
        spans = f"transform({findings_col}, it -> concat_ws(':', it.kind, it.start, it.end))"
        return f"array_join({spans}, ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(plain, it -> it.kind = '{kind}')))"
        for kind in SECRET_PATTERNS
    }
    return (
        find_secrets(read_corpus_table(spark, data_dir, "documents"))
        .selectExpr("*", "filter(findings, it -> size(it.encodings) = 0) AS plain")
        .select(
            "doc_id",
            *named_columns(
                **counts,
                base_sha256=f"sha2({format_spans('plain')}, 256)",
                spans=format_spans("findings"),
            ),
        )
    )


def document_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenizer = ByteBpe.from_definition(read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with trusted docs as the target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_log_ratios(docs, trusted_documents(spark, data_dir)))
