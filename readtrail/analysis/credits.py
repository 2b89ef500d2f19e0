"""Education credits, which learners earn by completing modules while logged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.dates import parse_day
from readtrail.functions.expressions import named_columns
from readtrail.functions.urls import canonical_path
from readtrail.sources.tables import read_events
from readtrail.vocabulary import MODULE_COMPLETION


def credit_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed modules and credit hours per login and month, with a running total.

    Completions are deduplicated by login and canonical path, so a module is credited once, in the
    month of its first completion, regardless of retakes, devices or URL variants. The highest
    finite credit hours and quiz score are used. Completions without a valid date fall back to the
    shard date. Those without a page cannot be matched to a module and are dropped.
    """

    def max_finite(column: str) -> str:
        return f"max({column}) FILTER (WHERE abs({column}) < double('Infinity'))"

    completions = only(read_events(spark, data_dir), MODULE_COMPLETION).filter(
        "user_id != ''"
    )
    fields = ("user_id", "date", "shard_date", "credit_hours", "quiz_score")
    earned_date = F.min(F.coalesce("date", parse_day("shard_date")))
    module_credits = (
        flatten(completions, *fields, having=["page_location"])
        .groupBy("user_id", canonical_path("page_location"))
        .agg(
            *named_columns(
                earned=earned_date,
                hours=max_finite("credit_hours"),
                score=max_finite("quiz_score"),
            )
        )
    )
    monthly_credits = module_credits.groupBy(
        "user_id", *named_columns(month="trunc(earned, 'month')")
    ).agg(
        *named_columns(
            modules="count(*)", credit_hours="sum(hours)", avg_quiz_score="avg(score)"
        )
    )
    return monthly_credits.fillna(0, ["credit_hours"]).selectExpr(
        "*",
        "sum(credit_hours) OVER (PARTITION BY user_id ORDER BY month) AS hours_to_date",
    )
