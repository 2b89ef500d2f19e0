from base64 import b64encode

import pyarrow as pa
import pytest

import corpus_pipeline
from readtrail.sources.workspace import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    table,
)

FOOTER = "All rights reserved by the owner of this site since 2001"

# Fake credential, used only for testing.
ENCODED_SECRET = b64encode(b"password=made-up-one1").decode()


def write_data_folder(spark, folder, rows: list[tuple]) -> str:
    documents(spark, rows, clashing=True).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, 1) for doc_id, _ in rows if doc_id in (20, 21, 23)]
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{random_text(1, 300)}\n{FOOTER}"),
        (21, f"{random_text(2, 300)}\n{FOOTER.replace('2001', '2002')}"),
        (22, replace_words(random_text(1, 300), {50: "x", 250: "y"})),
        (23, f"{random_text(3, 300)} {ENCODED_SECRET}"),
        (24, " ".join(f"{'ab'[n % 2]}{'!' * (n + 1)} ### $$$" for n in range(300))),
        (25, random_text(2, 300)),
        *[(26, random_text(4, 60))] * 2,
        (None, random_text(5, 5000)),
    ]
    folder = write_data_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_outputs = {"input": spark.read.parquet(f"{folder}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialise(
            stage(spark, list(stage_outputs.values())[-1], folder)
        )
    return stage_outputs


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("quality_rules", [None, 20, 21, 22, 23, 25, 26, 26]),
        ("line_dedup", [None, 20, 21, 22, 23, 26, 26]),
        ("near_dedup", [None, 20, 21, 23, 26]),
        ("secret_scan", [None, 20, 21, 23, 26]),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_schema(outputs, stage, ids):
    assert [row.doc_id for row in outputs[stage].orderBy("doc_id").collect()] == ids
    assert outputs[stage].dtypes == outputs["input"].dtypes


def test_packs_cleaned_documents(outputs):
    cleaned_by_id = {row.doc_id: row for row in outputs["secret_scan"].collect()}

    assert cleaned_by_id[20].text.endswith(FOOTER)
    assert cleaned_by_id[21].text == random_text(2, 300)
    assert cleaned_by_id[23].text == f"{random_text(3, 300)} [REDACTED]"
    assert all(row.n_chars == len(row.text) for row in cleaned_by_id.values())
    assert {
        row.doc_id for row in outputs["best_fit_packing"].collect()
    } == cleaned_by_id.keys()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
