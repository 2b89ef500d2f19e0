"""Predict, at module start, whether the session will include a completion."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten
from readtrail.functions.dates import DAY_US
from readtrail.functions.expressions import named_columns
from readtrail.operators.lanes import BUCKET, with_range_buckets
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import (
    IS_COMPLETION,
    IS_MODULE_START,
    IS_PAGE_VIEW,
    IS_SCROLL,
    SESSION_KEYS,
)

# Hash buckets per free-text feature. Hashing bounds the model size without dropping any value.
_HASH_BUCKETS = 509

# Session features as (aggregate function, per-event expression). Strings are hashed, which works
# equally well for the model and lets Spark aggregate them without sorting.
_FEATURE_AGGREGATES = {
    "device": (
        "max",
        f"nvl2(device_category, pmod(hash(device_category), {_HASH_BUCKETS}), NULL)",
    ),
    "platform": ("max", f"nvl2(platform, pmod(hash(platform), {_HASH_BUCKETS}), NULL)"),
    "channel": ("max", "nvl2(medium, hash(channel_group), NULL)"),
    "logged_in": ("max", "user_id IS NOT NULL"),
    "visit_number": ("min", "session_number"),
    "active_ms": ("sum", "engagement_time_msec"),
    "page_views": ("sum", f"int({IS_PAGE_VIEW})"),
    "scrolls": ("sum", f"int({IS_SCROLL})"),
}

# These are binned on a log2 scale, since both very low and very high values predict non-completion.
_NUMERIC_FEATURES = ("visit_number", "active_ms", "page_views", "scrolls")


def _aggregate_features(df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate to one row per group, excluding rows after the module start from the features."""
    not_after_start = "coalesce(at_us <= start_us, true)"
    feature_aggs = {
        name: f"{agg_func}({name}) FILTER (WHERE {not_after_start})"
        for name, (agg_func, _) in _FEATURE_AGGREGATES.items()
    }
    return df.groupBy(*group_keys).agg(
        *named_columns(
            at_us="min(at_us)",
            start_us="min(start_us)",
            done_us="max(done_us)",
            **feature_aggs,
        )
    )


def _aggregate_until_first_start(df: DataFrame, *group_keys: str) -> DataFrame:
    first_start = F.min("start_us").over(Window.partitionBy(*group_keys))
    return _aggregate_features(df.withColumn("start_us", first_start), *group_keys)


def build_module_start_features(events_df: DataFrame) -> DataFrame:
    """Return each session's first module start, with point-in-time features and a completion label.

    Events are aggregated per timestamp, then per range bucket, then per session, so no task sorts
    a whole session. Events after a bucket's first start are also after the session's first start,
    so they can be excluded from the features early.
    """
    fields = (
        "event_name",
        "engagement_time_msec",
        "session_number",
        "user_id",
        "platform",
    )
    context_fields = ("device_category", "medium", "channel_group")
    event_features_df = flatten(
        events_df, *fields, *context_fields, having=[*SESSION_KEYS, "event_timestamp"]
    ).selectExpr(
        *SESSION_KEYS,
        "event_timestamp",
        "event_timestamp AS at_us",
        f"IF({IS_MODULE_START}, event_timestamp, NULL) AS start_us",
        f"IF({IS_COMPLETION}, event_timestamp, NULL) AS done_us",
        *(f"{expr} AS {name}" for name, (_, expr) in _FEATURE_AGGREGATES.items()),
    )
    per_timestamp_df = _aggregate_features(
        event_features_df, *SESSION_KEYS, "event_timestamp"
    )
    bucketed_df = with_range_buckets(per_timestamp_df, *SESSION_KEYS, "event_timestamp")
    per_bucket_df = _aggregate_until_first_start(bucketed_df, *SESSION_KEYS, BUCKET)
    binned_features = {
        name: F.expr(f"floor(log2(1 + greatest({name}, 0)))")
        for name in _NUMERIC_FEATURES
    }
    return (
        _aggregate_until_first_start(per_bucket_df, *SESSION_KEYS)
        .filter("start_us IS NOT NULL")
        .withColumns(binned_features)
        .selectExpr(
            *SESSION_KEYS,
            "start_us",
            "coalesce(done_us > start_us, false) AS completed",
            *_FEATURE_AGGREGATES,
        )
    )


def score_starts(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and add the completion ``probability`` to ``scoring_df``."""
    num_starts, num_completions = train_df.selectExpr(
        "count(*)", "count_if(completed)"
    ).first()
    if num_completions in (0, num_starts):
        return scoring_df.withColumn(
            "probability", F.lit((num_completions + 1) / (num_starts + 2))
        )
    feature_tokens = F.array(
        *(
            F.expr(f"concat_ws('=', '{name}', string({name}))")
            for name in _FEATURE_AGGREGATES
        )
    )
    # The IRLS solver converges in a few passes, whereas gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.005, tol=1e-4, predictionCol="probability"
    )
    stages = [CountVectorizer(inputCol="facts", outputCol="features"), regression]
    labelled_df = train_df.select(
        *named_columns(facts=feature_tokens, label="double(completed)")
    )
    return (
        Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(scoring_df.withColumn("facts", feature_tokens))
    )


def completion_propensity(
    spark: SparkSession, data_dir: str, score_from: date = date(2021, 1, 1)
) -> DataFrame:
    """Predict the completion probability of each module start on or after ``score_from`` (UTC).

    The model is trained on earlier starts, and its features use no events after a start.
    ``completed`` is the actual outcome, for evaluating the predictions.
    """
    starts_df = materialise(build_module_start_features(read_events(spark, data_dir)))
    in_scoring_period = (
        F.col("start_us") >= (score_from - date(1970, 1, 1)).days * DAY_US
    )
    scored_df = score_starts(
        starts_df.filter(~in_scoring_period), starts_df.filter(in_scoring_period)
    )
    return scored_df.select(*SESSION_KEYS, "start_us", "completed", "probability")
