"""Page title extraction, tokenisation and a naive Bayes classifier for short texts."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import named_columns
from readtrail.operators.skew import salted_join
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import PAGE_VIEW


def get_page_titles(events_df: DataFrame) -> DataFrame:
    """Return each page's total views and most frequent title, breaking ties lexicographically."""
    return (
        flatten(only(events_df, PAGE_VIEW), having=["page_path", "page_title"])
        .groupBy("page_path", "page_title")
        .agg(*named_columns(views="count(*)"))
        .groupBy("page_path")
        .agg(
            *named_columns(
                page_title="min(struct(-views, page_title)).page_title",
                views="sum(views)",
            )
        )
    )


def words(column: str) -> Column:
    """Tokenise a text column into case-folded runs of Unicode letters and digits."""
    # Upper-casing first normalises spellings such as U+00DF (sharp s) and ss. The concat stops
    # Spark from optimising that step away as redundant.
    case_folded = F.lower(F.concat(F.upper(column), F.lit(" ")))
    return F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _compute_label_scores(texts_df: DataFrame, word_counts_df: DataFrame) -> DataFrame:
    """Score each distinct ``words`` array against the training word counts.

    ``known`` is the number of in-vocabulary words, and ``evidence`` maps each label to the sum of
    its smoothed log counts.
    """
    distinct_texts_df = texts_df.select("words").distinct()
    postings_df = distinct_texts_df.selectExpr(
        "words", "explode(array_distinct(words)) AS word"
    )
    entries_sql = (
        "collect_list(struct(label, evidence)) FILTER (WHERE label IS NOT NULL)"
    )
    return (
        salted_join(postings_df, word_counts_df, "word", "words")
        .groupBy("words", "label")
        .agg(*named_columns(evidence="sum(ln(count + 1))", matches="count(*)"))
        .groupBy("words")
        .agg(
            *named_columns(
                evidence=f"map_from_entries({entries_sql})", known="max(matches)"
            )
        )
    )


def classify(train_df: DataFrame, label_col: str, texts_df: DataFrame) -> DataFrame:
    """Train naive Bayes on ``train_df`` and add the ``predicted`` label to ``texts_df``.

    Both inputs need a ``words`` column and are scanned several times, so materialise them first.
    Word counts stay in a DataFrame that is joined to the texts, so the vocabulary size is unlimited.
    The prediction is null only if the training set is empty. ``confidence`` is its probability, or
    0 for a text with no in-vocabulary words.
    """
    train_df = train_df.select(
        *named_columns(label=label_col, words="array_distinct(words)")
    )
    label_stats_df = train_df.groupBy("label").agg(
        *named_columns(texts="count(*)", words="sum(array_size(words))")
    )
    label_stats = sorted(
        label_stats_df.collect(), key=lambda row: (-row.texts, row.label)
    )
    if not label_stats:
        return texts_df.select(
            "*", *named_columns(predicted="string(NULL)", confidence="0D")
        )
    # Each word gets one row per label it occurs with, plus a total row with a null label.
    postings_df = train_df.selectExpr("label", "explode(words) AS word")
    grouped = postings_df.groupingSets([["word", "label"], ["word"]], "word", "label")
    word_counts_df = materialise(grouped.count())
    vocab_size = max(word_counts_df.filter("label IS NULL").count(), 1)

    labels = F.lit([row.label for row in label_stats])
    log_priors = F.lit([log(row.texts + 1) for row in label_stats])
    log_denominators = F.lit([log(row.words + vocab_size) for row in label_stats])

    def score_label(label: Column, index: Column) -> Column:
        log_count_sum = F.zeroifnull(F.try_element_at("evidence", label))
        return F.round(
            log_priors[index]
            + log_count_sum
            - F.zeroifnull("known") * log_denominators[index],
            9,
        )

    best_label = F.element_at(
        labels, F.array_position("scores", F.array_max("scores")).cast("int")
    )
    softmax_denominator = (
        "aggregate(scores, 0D, (total, it) -> total + exp(it - array_max(scores)))"
    )
    return (
        salted_join(
            texts_df,
            _compute_label_scores(texts_df, word_counts_df),
            "words",
            ", ".join(texts_df.columns),
            "left",
        )
        .withColumn("scores", F.transform(labels, score_label))
        .select(
            *texts_df.columns,
            *named_columns(
                predicted=best_label,
                confidence=f"nvl2(known, 1 / {softmax_denominator}, 0D)",
            ),
        )
    )
