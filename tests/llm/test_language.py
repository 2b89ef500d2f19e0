from math import sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from readtrail.llm import jobs
from readtrail.llm.language import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, sort_rows

EXAMPLES = [
    ("en", "the weather is nice and the children are playing"),
    ("en", "she thought that they were with him"),
    ("de", "das Wetter ist schön und die Kinder spielen"),
    ("de", "sie dachte, dass sie bei ihm wären"),
    ("ru", "погода хорошая, и дети играют"),
]


def make_labelled_table(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(
        spark, rows_with_ids, doc_id=pa.int64(), lang=pa.string(), text=pa.string()
    )


def reference_kernel(left: str, right: str) -> float:
    left_ngrams, right_ngrams = (
        {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}
        for text in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(left_ngrams & right_ngrams) / sqrt(len(left_ngrams) * len(right_ngrams))


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "no language"), ("xx", None), ("xx", "123")]
    return fit_language_model(
        make_labelled_table(spark, [*EXAMPLES, EXAMPLES[0], *invalid_examples])
    )


def test_kernel_counts_shared_distinct_ngrams():
    landmarks = [text for _, text in EXAMPLES]
    texts = ["", "a", "THE the the", "Kinder 😀 дети", *landmarks] * 40

    expected = [
        [reference_kernel(text, landmark) for landmark in landmarks] for text in texts
    ]
    assert np.allclose(SpectrumKernel(landmarks, 4)(pa.array(texts)), expected)
    assert np.allclose(SpectrumKernel(landmarks, 4)(pa.array([""])), expected[:1])


def test_fit_matches_kernel_ridge_when_all_examples_are_landmarks(model):
    texts = model.kernel.landmarks
    language_by_text = {text: lang for lang, text in EXAMPLES}
    gram = np.array(
        [[reference_kernel(left, right) for right in texts] for left in texts]
    )
    targets = [
        [language_by_text[text] == lang for lang in model.languages] for text in texts
    ]

    assert model.languages == ["de", "en", "ru"]
    assert np.allclose(
        model.coefficients, np.linalg.solve(gram + 0.01 * np.eye(5), targets)
    )


def test_identifies_languages_of_edge_case_rows(spark, model):
    digit_prefixed_text = "12345 " * 100_000 + "дети играют"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "die Kinder"),
        (50, "the children"),
        (50, "the children"),
        (51, digit_prefixed_text),
    ]
    predictions = identify_languages(
        documents(spark, rows, clashing=True), model
    ).collect()
    language_by_id = {row.doc_id: row.lang_pred for row in predictions}

    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for doc_id, text in rows:
        assert (language_by_id[doc_id] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
    assert [language_by_id[doc_id] for doc_id in (None, 50, 51)] == ["de", "en", "ru"]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(make_labelled_table(spark, []))

    assert sort_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_documents_are_predicted_without_their_labels(
    spark, sample_data, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_data}/sf0.01/documents.parquet")
    masked_label_sql = "IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label_sql).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        jobs.document_languages(spark, str(tmp_path)).join(docs_df, "doc_id").collect()
    )

    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
