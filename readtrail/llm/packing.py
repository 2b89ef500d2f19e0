"""Pack tokenised documents into training sequences, splitting only those longer than a sequence."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.best_fit import pack_best_fit
from readtrail.llm.corpus import sanitized_text
from readtrail.llm.tokens import library_encoder, append_end_tokens
from readtrail.llm.workers import lists, map_batches, lengths_to_offsets, expand_ranges
from readtrail.sources.workspace import materialise

SEQUENCE_TOKENS = 4096

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice, encoded in library_encoder(tokenizer)(batch["text"]):
            token_ids, doc_lengths = append_end_tokens(encoded, end_id)
            piece_counts = -(-doc_lengths // capacity)
            starts = capacity * expand_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - starts, capacity
            )
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": batch["doc_id"][row_slice].take(
                    np.repeat(np.arange(len(doc_lengths)), piece_counts)
                ),
                "piece": starts // capacity,
                "start": starts,
                "length": lengths,
                "ids_crc32": list(
                    map(zlib.crc32, np.split(token_ids.astype("<u4"), offsets[1:-1]))
                ),
                **({"ids": lists(token_ids, offsets)} if with_ids else {}),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    schema = _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return materialise(map_batches(texts, split_batch, schema))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each document piece a position in a sequence of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizer`` definition and terminated with ``end_id``. Only
    documents longer than ``capacity`` are split, into full-length pieces and a remainder. Each row
    has the ``doc_id``, ``piece`` index, ``start`` within the document, ``length``, ``ids_crc32``
    (over little-endian 32-bit token ids), ``sequence_id`` and ``offset``. Null or empty text yields
    only the end token. Duplicate texts, duplicate rows and rows with a null id are all packed.
    """
    return pack_best_fit(
        _split_into_pieces(docs, tokenizer, end_id, capacity, with_ids=False), capacity
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build the sequences laid out by ``pack_documents``: ``sequence_id``, ``ids`` and ``pieces``.

    Each piece has its ``offset``, ``length``, ``doc_id`` and ``piece`` index, for building attention
    masks. Token ids are excluded from the packing steps and joined back at the end.
    """
    pieces = _split_into_pieces(docs, tokenizer, end_id, capacity, with_ids=True)
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    sorted_pieces_sql = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    )
    return (
        pack_best_fit(pieces.drop("ids"), capacity)
        .withColumn("key", join_key)
        .join(pieces.select(join_key, "ids").dropDuplicates(["key"]), "key")
        .groupBy("sequence_id")
        .agg(*named_columns(parts=sorted_pieces_sql))
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
