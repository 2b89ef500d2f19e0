"""Language identification using string kernels.

The kernel counts the distinct character n-grams shared by two texts, up to a maximum n-gram length,
normalised so that self-similarity is 1. A one-vs-rest kernel ridge regression is fitted for each
language using a Nyström approximation over a small set of landmark passages. Scoring takes two
matrix multiplications: n-gram presence by landmarks, then kernel values by coefficients.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.corpus import sanitized_text
from readtrail.llm.workers import lists, map_batches, iter_text_slices
from readtrail.operators.lookup import join_lookup
from readtrail.sources.workspace import materialise, release

UNDETERMINED_LANGUAGE = "und"

# Each 32-bit key packs an n-gram hash and the index of its text within the batch.
_NGRAM_BITS, _TEXT_BITS = 24, 8
_TEXTS_PER_BATCH = 1 << _TEXT_BITS

# The 32-bit golden-ratio multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PASSAGE_CHARACTERS = 400


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    for row_slice in iter_text_slices(texts, 1 << 18):
        for start in range(row_slice.start, row_slice.stop, _TEXTS_PER_BATCH):
            yield slice(start, min(start + _TEXTS_PER_BATCH, row_slice.stop))


def _extract_distinct_ngrams(
    texts: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs in a batch as two parallel arrays."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.uint32), list(map(len, padded))
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(max_length):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] * _HASH_MULTIPLIER + code_points[shift:]
        ) * _HASH_MULTIPLIER
        is_same_text = text_indices[shift:] == text_indices[: len(hashes)]
        keys.append(
            (hashes >> _TEXT_BITS << _TEXT_BITS | text_indices[shift:])[is_same_text]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return keys >> _TEXT_BITS, keys & (_TEXTS_PER_BATCH - 1)


@dataclass
class SpectrumKernel:
    """Spectrum kernel against fixed ``landmarks``, using n-grams up to length ``longest``."""

    landmarks: list[str]
    longest: int

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash to row lookup (-1 if absent) and the landmark presence matrix."""
        landmark_ngrams = [
            _extract_distinct_ngrams(pa.array([text]), self.longest)[0]
            for text in self.landmarks
        ]
        vocabulary = np.unique(np.concatenate(landmark_ngrams))
        ngram_to_row = np.full(1 << _NGRAM_BITS, -1, np.int32)
        ngram_to_row[vocabulary] = np.arange(len(vocabulary))
        matrix = np.zeros((len(vocabulary), len(landmark_ngrams)), bool)
        for column, ngrams in enumerate(landmark_ngrams):
            matrix[ngram_to_row[ngrams], column] = True
        return ngram_to_row, matrix

    @cached_property
    def _landmark_sizes(self) -> np.ndarray:
        return self._tables[1].sum(axis=0)

    def _of_batch(self, texts: pa.Array) -> np.ndarray:
        ngram_to_row, landmark_matrix = self._tables
        ngrams, text_indices = _extract_distinct_ngrams(texts, self.longest)
        ngram_counts = np.bincount(text_indices)
        rows = ngram_to_row[ngrams]
        rows, text_indices = rows[rows >= 0], text_indices[rows >= 0]
        is_first_occurrence = np.diff(rows, prepend=-1) > 0
        text_matrix = np.zeros((is_first_occurrence.sum(), len(texts)), np.float32)
        text_matrix[np.cumsum(is_first_occurrence) - 1, text_indices] = 1
        shared_counts = text_matrix.T @ landmark_matrix[
            rows[is_first_occurrence]
        ].astype(np.float32)
        return shared_counts / np.sqrt(np.outer(ngram_counts, self._landmark_sizes))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return np.concatenate(
            [
                self._of_batch(texts[row_slice])
                for row_slice in _iter_batch_slices(texts)
            ]
        )

    def __reduce__(self) -> tuple:
        return SpectrumKernel, (self.landmarks, self.longest)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``coefficients`` has a row per landmark and a column per language."""

    languages: list[str]
    kernel: SpectrumKernel
    coefficients: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its share of the positive regression outputs."""
        outputs = self.kernel(texts) @ self.coefficients
        clipped_outputs = np.maximum(outputs, np.finfo(np.float32).tiny)
        scores = clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1)
        predictions = np.array(self.languages, object)[outputs.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, predictions, UNDETERMINED_LANGUAGE), np.where(
            has_letter, scores.round(6), 0.0
        )


def _limit_per_language(df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the lowest sampling key (``ticket``) for each language.

    Spark also applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("ticket", "text")
    )
    return df.withColumn("place", row_number).filter(f"place <= {limit}").drop("place")


def _sample_training_data(labelled_df: DataFrame, max_per_language: int) -> DataFrame:
    sampling_key = F.expr(f"pmod(xxhash64(doc_id), {2**53}L) / {2**53}D").alias(
        "ticket"
    )
    keyed_df = labelled_df.filter("lang IS NOT NULL").select(
        "lang", sanitized_text(), sampling_key
    )
    candidates_df = join_lookup(
        keyed_df, materialise(keyed_df.groupBy("lang").count()), ["lang"], "inner"
    ).filter(rf"ticket * count < {2 * max_per_language} AND text RLIKE r'\p{{L}}'")
    return (
        _limit_per_language(candidates_df, max_per_language)
        .select("lang", "text")
        .distinct()
    )


def _compute_normal_equations(
    examples: DataFrame, kernel: SpectrumKernel, languages: list[str]
) -> np.ndarray:
    """Compute ``K' [K Y]`` over all examples, for kernel matrix ``K`` and one-hot targets ``Y``."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[dict]:
        kernel_matrix = kernel(batch["text"])
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages))
        ]
        cells = (kernel_matrix.T @ np.hstack([kernel_matrix, targets])).ravel()
        yield {"cells": lists(cells, [0, len(cells)])}

    totals = (
        map_batches(examples, compute_partial_sums, "cells array<double>")
        .selectExpr("posexplode(cells) AS (cell, value)")
        .groupBy("cell")
        .agg(*named_columns(value="sum(value)"))
        .toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy().reshape(len(kernel.landmarks), -1)


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 1000,
    num_landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``; return None if no labelled text has a letter.

    Samples up to ``documents_per_language`` rows per language using a hash of ``doc_id``. Their
    full texts are split into passages, which are the training examples, and ``num_landmarks`` is
    divided evenly among the languages. The normal equations are aggregated on the executors, and
    their size depends on the number of landmarks rather than the number of examples.
    """
    sample_df = materialise(_sample_training_data(labelled_df, documents_per_language))
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    if not languages:
        return None
    passages = sample_df.repartition("text").selectExpr(
        "lang",
        f"explode(regexp_extract_all(text, '(?s).{{1,{_PASSAGE_CHARACTERS}}}', 0)) AS text",
    )
    landmarks_df = _limit_per_language(
        passages.distinct().withColumn("ticket", F.xxhash64("text")),
        max(num_landmarks // len(languages), 1),
    )
    kernel = SpectrumKernel(
        sorted({row.text for row in landmarks_df.collect()}), max_ngram_length
    )
    gram, moments = np.hsplit(
        _compute_normal_equations(passages, kernel, languages), [-len(languages)]
    )
    release(sample_df)
    penalty = ridge * kernel(pa.array(kernel.landmarks))
    return LanguageModel(languages, kernel, np.linalg.lstsq(gram + penalty, moments)[0])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and a 0-1 ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``model``
    is None. Ties go to the language that sorts first. Each row is scored independently on its full
    text, with no shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    if model is None:
        return texts.select(
            "doc_id", *named_columns(lang_pred=F.lit(UNDETERMINED_LANGUAGE), score="0D")
        )

    def predict_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        languages, scores = model.predict(batch["text"])
        yield {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_batches(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )
