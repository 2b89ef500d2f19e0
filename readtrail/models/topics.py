"""Discover the site's themes and compare search demand with content supply for each.

Themes are not predefined. Each title is grouped under its word with the highest document frequency,
and words with enough titles become subjects. A classifier trained on those titles learns each
subject's wider vocabulary and assigns the remaining titles.

A search is answered by the titles that contain all its words, and counts as demand for their
subjects. An unanswered search is assigned the subject inferred from its words. If there is none,
its most searched word becomes a separate theme, whose supply is all titles containing that word.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import first_match, named_columns, sum_columns
from readtrail.models.text import classify, words
from readtrail.operators.skew import salted_join
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import PAGE_VIEW, SITE_SEARCH

NO_THEME = "(no theme)"


def _aggregate_texts(events_df: DataFrame) -> DataFrame:
    """Return each distinct ``words`` array with a title flag (1 or 0), page views and searches.

    Supply is counted in titles because one article can have many URLs.
    """
    title_views_df = (
        flatten(only(events_df, PAGE_VIEW), having=["page_title"])
        .groupBy("page_title")
        .count()
    )
    titles_df = title_views_df.select(
        *named_columns(
            words=words("page_title"), titles="1L", page_views="count", searches="0L"
        )
    )
    searches_df = flatten(only(events_df, SITE_SEARCH), having=["search_term"]).select(
        *named_columns(
            words=words("search_term"), titles="0L", page_views="0L", searches="1L"
        )
    )
    texts_df = titles_df.union(searches_df).filter("array_size(words) > 0")
    return texts_df.groupBy("words").agg(
        *named_columns(titles="max(titles)"), *sum_columns("page_views", "searches")
    )


def _explode_words(texts_df: DataFrame) -> DataFrame:
    return texts_df.selectExpr("*", "explode(array_distinct(words)) AS word")


def _with_keywords(
    texts_df: DataFrame, max_titles: float, min_searches: float
) -> DataFrame:
    """Add each text's keywords: ``leading`` (most titles), ``sought`` (most searches), ``rarest``.

    Words in more than ``max_titles`` titles are excluded from the first two. ``rarest`` is the word
    in the fewest titles, or null if the text has a word that appears in no title.
    """
    word_aggs = named_columns(
        spread="sum(titles)", demand="sum(searches)", count="count(*)"
    )
    word_stats_df = materialise(
        _explode_words(texts_df).groupBy("word").agg(*word_aggs)
    )

    def top_word_sql(count_col: str, min_count: float) -> str:
        is_eligible = f"spread <= {max_titles} AND {count_col} >= {min_count}"
        return f"min(IF({is_eligible}, struct(-{count_col}, word), NULL)).word"

    return (
        salted_join(
            _explode_words(texts_df),
            word_stats_df,
            "word",
            "words",
            sizes=word_stats_df,
        )
        .groupBy(*texts_df.columns)
        .agg(
            *named_columns(
                leading=top_word_sql("spread", 1),
                sought=top_word_sql("demand", min_searches),
                rarest="IF(min(spread) > 0, min(struct(spread, word)).word, NULL)",
            )
        )
    )


def _with_subject(texts_df: DataFrame, min_titles: float) -> DataFrame:
    keyword_titles_df = texts_df.filter("titles > 0 AND leading IS NOT NULL")
    subjects_df = (
        keyword_titles_df.groupBy("leading").count().filter(f"count >= {min_titles}")
    )
    has_subject_keyword = F.col("leading").isin(
        [row.leading for row in subjects_df.collect()]
    )
    subject_rules = [
        (has_subject_keyword, F.col("leading")),
        (F.col("confidence") > 0.5, F.col("predicted")),
    ]
    classified_df = classify(
        keyword_titles_df.filter(has_subject_keyword), "leading", texts_df
    )
    return classified_df.select(
        *texts_df.columns, first_match(subject_rules).alias("subject")
    )


def _match_searches_to_titles(texts_df: DataFrame) -> DataFrame:
    """Allocate each answered search across themes in proportion to their matching titles.

    A title that matches a phrase must contain its rarest word, so that word is the join key.
    """
    postings_df = _explode_words(texts_df.filter("titles > 0")).select(
        *named_columns(
            rarest="word", title="words", theme=f"coalesce(subject, '{NO_THEME}')"
        )
    )
    searches_df = texts_df.filter("searches > 0").select("words", "searches", "rarest")
    word_matches_df = searches_df.filter("array_size(words) = 1").join(
        postings_df.groupBy("rarest", "theme").count(), "rarest"
    )
    phrase_matches_df = (
        salted_join(
            postings_df, searches_df.filter("array_size(words) > 1"), "rarest", "title"
        )
        .filter("array_size(array_except(words, title)) = 0")
        .groupBy(*searches_df.columns, "theme")
        .count()
    )
    share_sql = "count / sum(count) OVER (PARTITION BY words)"
    matches_df = word_matches_df.unionByName(phrase_matches_df)
    return matches_df.selectExpr(
        "words", "theme", f"searches * {share_sql} AS searches"
    )


class _ThemedTexts(NamedTuple):
    """Titles, answered searches and unanswered searches, each with a ``theme`` column."""

    titles: DataFrame
    answered: DataFrame
    unanswered: DataFrame


def _assign_themes(
    events_df: DataFrame, min_share: float, max_share: float
) -> _ThemedTexts:
    texts_df = materialise(_aggregate_texts(events_df))
    num_titles, num_searches = (
        texts_df.agg(*sum_columns("titles", "searches")).fillna(0).first()
    )
    keywords_df = materialise(
        _with_keywords(
            texts_df, max(1, max_share * num_titles), min_share * num_searches
        )
    )
    classified_df = materialise(
        _with_subject(keywords_df, min_titles=min_share * num_titles)
    )
    answered_df = materialise(_match_searches_to_titles(classified_df))
    unanswered_df = classified_df.filter("searches > 0").join(
        answered_df, "words", "left_anti"
    )
    return _ThemedTexts(
        classified_df.filter("titles > 0").withColumn(
            "theme", F.coalesce("subject", F.lit(NO_THEME))
        ),
        answered_df,
        unanswered_df.withColumn(
            "theme", F.coalesce("subject", "sought", F.lit(NO_THEME))
        ),
    )


def _count_titles_by_theme(themed_texts: _ThemedTexts) -> DataFrame:
    """Return each subject's titles and, for search-only themes, the titles containing their word."""
    search_only_themes_df = themed_texts.unanswered.select("theme").subtract(
        themed_texts.titles.select("theme")
    )
    mentions_df = _explode_words(themed_texts.titles.drop("theme")).withColumnRenamed(
        "word", "theme"
    )
    mentions_df = mentions_df.filter(
        F.col("theme").isin([row.theme for row in search_only_themes_df.collect()])
    )
    return themed_texts.titles.withColumn(
        "is_subject", F.col("theme") != NO_THEME
    ).unionByName(mentions_df.withColumn("is_subject", F.lit(False)))


def _collect_top_examples(
    counts_df: DataFrame, output_col: str, top_n: int
) -> DataFrame:
    """List each theme's top texts, ranked by frequency weighted by specificity to the theme.

    The input columns must be theme, text and count, in that order.
    """
    rank_window = Window.partitionBy("theme").orderBy(F.desc("weight"), "text")
    examples_sql = (
        "array_join(sort_array(collect_list(struct(place, text))).text, ', ')"
    )
    return (
        counts_df.toDF("theme", "text", "uses")
        .filter("uses > 0")
        .groupBy("theme", "text")
        .agg(*sum_columns("uses"))
        .selectExpr("*", "pow(uses, 2) / sum(uses) OVER (PARTITION BY text) AS weight")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .groupBy("theme")
        .agg(F.expr(examples_sql).alias(output_col))
    )


def discover_content_topics(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.01,
    max_share: float = 0.25,
    examples: int = 5,
) -> DataFrame:
    """Discover themes in page titles and site searches, and report their content gaps.

    Many unanswered searches, or many searches per title, indicate a gap. A theme's keyword must
    appear in at least ``min_share`` of titles or searches, which limits the number of themes. Words
    in more than ``max_share`` of titles are too common to be keywords. Each theme lists up to
    ``examples`` top words and unanswered searches; see ``unanswered_searches`` for the full list.
    """
    themed_texts = _assign_themes(read_events(spark, data_dir), min_share, max_share)
    supply_df = _count_titles_by_theme(themed_texts)
    unanswered_df = themed_texts.unanswered
    demand_df = themed_texts.answered.selectExpr(
        "theme", "searches", "0L AS unanswered_searches"
    ).union(unanswered_df.select("theme", "searches", "searches"))
    metric_columns = ("titles", "page_views", "searches", "unanswered_searches")
    title_words_df = _explode_words(supply_df).select("theme", "word", "titles")
    search_terms_df = unanswered_df.selectExpr(
        "theme", "array_join(words, ' ')", "searches"
    )
    return (
        supply_df.select("theme", "is_subject", "titles", "page_views")
        .unionByName(demand_df, allowMissingColumns=True)
        .groupBy("theme")
        .agg(
            *named_columns(is_subject="any(is_subject) <=> true"),
            *sum_columns(*metric_columns),
        )
        .fillna(0)
        .withColumn("searches_per_title", F.try_divide("searches", "titles"))
        .withColumn("views_per_title", F.try_divide("page_views", "titles"))
        .join(
            _collect_top_examples(title_words_df, "top_words", examples),
            "theme",
            "left",
        )
        .join(
            _collect_top_examples(search_terms_df, "top_unanswered", examples),
            "theme",
            "left",
        )
        .orderBy(F.desc("unanswered_searches"), F.desc("searches_per_title"), "theme")
    )


def unanswered_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, max_share: float = 0.25
) -> DataFrame:
    """Return each search term that no single title fully matches, with its theme and search count."""
    unanswered_df = _assign_themes(
        read_events(spark, data_dir), min_share, max_share
    ).unanswered
    return unanswered_df.selectExpr(
        "array_join(words, ' ') AS term", "theme", "searches"
    )
