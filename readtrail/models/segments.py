"""Segment users by the distribution of content categories they read."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.expressions import named_columns, quote
from readtrail.functions.labels import CATEGORIES, content_category
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import PAGE_VIEW


def compute_category_shares(events_df: DataFrame) -> DataFrame:
    """Return each user's ``page_views`` and an array, ``mix``, of their shares by content category."""
    share_exprs = (
        f"count_if(category = {quote(category)}) / count(*)" for category in CATEGORIES
    )
    return (
        flatten(only(events_df, PAGE_VIEW), having=["user_pseudo_id", "page_path"])
        .withColumn("category", content_category())
        .groupBy("user_pseudo_id")
        .agg(
            *named_columns(
                page_views="count(*)", mix=f"array({', '.join(share_exprs)})"
            )
        )
    )


def audience_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    min_views: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with at least ``min_views`` page views by k-means on their category shares.

    Users are weighted equally regardless of activity. Segment labels are zero-based and unordered.
    """
    shares_df = compute_category_shares(read_events(spark, data_dir)).filter(
        f"page_views >= {min_views}"
    )
    features_df = materialise(shares_df).withColumn("features", array_to_vector("mix"))
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("prediction", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct feature vectors than clusters.
        clustered_df = (
            KMeans(k=segments, seed=seed, tol=1e-3, solver="row")
            .fit(features_df)
            .transform(features_df)
        )
    return clustered_df.selectExpr(
        "user_pseudo_id", "page_views", "bigint(prediction) AS segment"
    )
