import re
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from readtrail.llm import jobs
from readtrail.llm.quality import fit_log_ratios, score_quality, filter_by_quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, sort_rows

ZERO_WEIGHTS = [0.0] * 16


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    distinct_words = [f"u{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n\n \n \na b c\na b c \n<#*$%&|>",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:75] + distinct_words[:25]),
        " ".join(distinct_words[:74] + distinct_words[:26]),
        *(random_text(seed, 200, vocabulary=4 + seed) for seed in range(10)),
        # Long enough to cause 32-bit hash collisions between distinct trigrams.
        random_text(0, 300_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    scored_df = score_quality(documents(spark, rows, clashing=True), ZERO_WEIGHTS)

    expected = [
        (doc_id, *reference_statistics(text), not reference_statistics(text)[-1], 0.0)
        for doc_id, text in rows
    ]
    assert sort_rows(scored_df) == sort_rows(expected)


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    docs_df = documents(spark, [(1, "good " * 30), (2, "bad " * 10), (3, "")])
    log_ratios = fit_log_ratios(docs_df, docs_df.where("doc_id = 1"))

    # The trusted set holds 75% of all n-grams. The last word forms a bigram with the end of text.
    def log_ratio(target_count: int, raw_count: int) -> float:
        return log((target_count + 5) / (0.75 * raw_count + 5))

    scores = dict(
        score_quality(docs_df, log_ratios).select("doc_id", "score").collect()
    )
    good_score = sum(n * log_ratio(n, n) for n in (30, 29, 1)) / 60
    bad_score = sum(n * log_ratio(0, n) for n in (10, 9, 1)) / 20
    assert scores == pytest.approx({1: good_score, 2: bad_score, 3: 0}, abs=1e-4)


@pytest.mark.parametrize(
    "good, bad", [("reading", "betting"), ("mp3", "tv3"), ("पानी", "रानी")]
)
def test_tokenization_does_not_split_words(spark, good, bad):
    docs_df = documents(spark, [(1, good), (2, bad)])
    scored_df = score_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id = 1"))
    )

    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores == pytest.approx({1: log(6 / 5.5), 2: log(5 / 5.5)}, abs=1e-4)


# The keyword spam and corrupted words are synthetic test data.
@pytest.mark.parametrize(
    "spelling, vocabulary",
    [("casino{}", 60), ("###{}", 500), ("{0}###{0}", 500), ("{}###", 500)],
)
def test_rejects_low_quality_documents_regardless_of_word_suffix(
    spark, spelling, vocabulary
):
    good_rows = [(doc_id, random_text(doc_id, 300, 500)) for doc_id in range(300)]
    low_quality_rows = [
        (
            doc_id,
            " ".join(
                map(spelling.format, random_text(doc_id, 150, vocabulary).split())
            ),
        )
        for doc_id in range(300, 320)
    ]
    docs_df = documents(spark, good_rows + low_quality_rows)
    scored_rows = score_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 150"))
    ).collect()

    assert not any(row.base_failed for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.kept} == set(range(300))


def test_rejects_low_quality_documents_in_holdout_set(spark, sample_data):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_data}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0"), max_trusted=100
    )
    holdout_df = score_quality(docs_df, log_ratios).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )

    pass_rates_df = (
        holdout_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(kept)")))
    )
    assert dict(pass_rates_df.collect()) == {0: 0.0, 1: 1.0}


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [(1, random_text(1, 60)), (1, random_text(1, 60)), (2, None)],
        clashing=True,
    )
    filtered_df = filter_by_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))

    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df) == sort_rows(docs_df.where("doc_id = 1"))


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert score_quality(docs_df, fit_log_ratios(docs_df, docs_df)).collect() == []


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, sample_data):
    filtered_df = jobs.document_quality(spark, f"{sample_data}/sf0.001").where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()

    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("array_remove(") == 1
