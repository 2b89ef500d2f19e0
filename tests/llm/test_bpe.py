import json
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readtrail.llm import jobs, tokens
from readtrail.llm.bpe import ByteBpe, BpeCodec, decode_documents, encode_documents
from readtrail.llm.corpus import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, sort_rows

FRAGMENTS = [*" \n\t\r\x0b\x85  '.,!=-0aeé日😀࢏", "'s", "'ll", " the", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_definition(read_tokenizer(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(tokenizer) -> BpeCodec:
    return BpeCodec(tokenizer)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer.definition)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    ((_, ids),) = codec.encode_batch(pa.array(texts))

    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids) == texts


def test_word_cache_eviction_does_not_change_ids(codec, library, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 3)
    encoder = tokens.CachingWordEncoder(codec.encode_each)
    for text in ("one, two, three and four", "four and five, two", "", "one, two"):
        ((_, ids),) = encoder(pa.array([text]))
        assert ids.to_pylist() == [library.encode(text).ids]


def test_backtracking_on_repeated_and_concatenated_tokens(codec, library):
    repeated = [
        unit * count
        for unit in ("a", "=", "ab", "0", ".", "\n", "ÃÂ")
        for count in range(1, 70)
    ]
    concatenated = [
        library.decode([n, n * 7 % 50_000]).replace(" ", "")
        for n in range(256, 50_000, 9)
    ]

    assert codec.encode_each(repeated + concatenated) == [
        encoding.ids for encoding in library.encode_batch(repeated + concatenated)
    ]


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, "long text. " * 100_000),
    ]
    encoded_df = encode_documents(documents(spark, rows, clashing=True), tokenizer)

    assert sort_rows(encoded_df) == sort_rows(
        (doc_id, library.encode(text or "").ids) for doc_id, text in rows
    )
    decoded_df = decode_documents(encoded_df, tokenizer)
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, []), (3, [None, -1, 64, 10**12])]
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int64()))

    assert sort_rows(decode_documents(encoded_df, tokenizer)) == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]
    assert decode_documents(
        encode_documents(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_unsupported_tokenizers(tokenizer):
    lowercase_config = json.loads(tokenizer.definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    for definition in (
        json.dumps(lowercase_config),
        read_tokenizer(jobs.PACKING_TOKENIZER),
    ):
        with pytest.raises(ValueError, match="byte-level"):
            ByteBpe.from_definition(definition)


def test_sample_corpus_digests_match_library(spark, sample_data, library):
    def compute_digests(doc: dict) -> tuple:
        ids = library.encode(doc["text"]).ids
        payloads = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    docs = pq.read_table(f"{sample_data}/sf0.001/documents.parquet").to_pylist()
    result_df = jobs.document_encodings(spark, f"{sample_data}/sf0.001")
    assert sort_rows(result_df) == sort_rows(map(compute_digests, docs))
