"""Predict categories for pages that are missing from the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from readtrail.models.text import classify, get_page_titles, words
from readtrail.operators.lookup import join_lookup
from readtrail.sources.tables import read_events, read_taxonomy
from readtrail.sources.workspace import materialise

# Deterministic split that holds out about 20% of catalogued pages from training.
_IS_TRAINING_ROW = "content_category IS NOT NULL AND length(page_path) % 5 != 0"


def page_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised viewed page, training on categorised page titles.

    Holdout pages are also predicted and returned with their ``known_category``, so that editors
    can assess the model's accuracy.
    """
    titles_df = get_page_titles(read_events(spark, data_dir)).withColumn(
        "words", words("page_title")
    )
    pages_df = materialise(
        join_lookup(titles_df, read_taxonomy(spark, data_dir), ["page_path"], "left")
    )
    predictions_df = classify(
        pages_df.filter(_IS_TRAINING_ROW),
        "content_category",
        pages_df.filter(f"NOT ({_IS_TRAINING_ROW})"),
    )
    return predictions_df.selectExpr(
        "page_path",
        "page_title",
        "content_category AS known_category",
        "predicted AS predicted_category",
    )
