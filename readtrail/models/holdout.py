"""Measure campaign lift against each campaign's holdout group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.functions.dates import DAY_US
from readtrail.functions.expressions import named_columns
from readtrail.models.intervals import with_lift_interval, outcome_variance_sql
from readtrail.operators.skew import salted_join
from readtrail.sources.tables import read_events, read_table
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import MODULE_COMPLETION


def _get_first_assignments(sends_df: DataFrame) -> DataFrame:
    """Return the first send time and group per campaign and user, ignoring later reminders."""
    return (
        sends_df.dropna(subset=["campaign", "user_id"])
        .groupBy(*named_columns(campaign="lower(trim(campaign))"), "user_id")
        .agg(
            *named_columns(
                first="min(struct(unix_micros(sent_at) AS sent_us, NOT held_out AS addressed))"
            )
        )
        .selectExpr("campaign", "user_id", "first.*")
    )


def campaign_holdout_lift(
    spark: SparkSession, data_dir: str, follow_days: int = 7
) -> DataFrame:
    """Estimate each campaign's incremental completions over its holdout, with a 95% interval.

    Both groups are tracked for ``follow_days`` from their first send, whether or not they arrived
    via the campaign. A holdout user who was sent a reminder by mistake stays in the holdout group
    (intention to treat), which keeps the groups comparable. Without a holdout the estimate is null.
    """
    assignments_df = materialise(
        _get_first_assignments(read_table(spark, data_dir, "campaign_sends"))
    )
    events_df = only(read_events(spark, data_dir), MODULE_COMPLETION)
    completions_df = flatten(
        events_df, having=["user_id", "event_timestamp"]
    ).distinct()
    outcomes_df = (
        salted_join(completions_df, assignments_df, "user_id", "event_timestamp")
        .filter(
            f"event_timestamp >= sent_us AND event_timestamp < sent_us + {follow_days * DAY_US}"
        )
        .groupBy("campaign", "user_id")
        .agg(*named_columns(outcome="count(*)"))
    )
    campaign_aggs = named_columns(
        addressed_logins="count_if(addressed)",
        held_out_logins="count_if(NOT addressed)",
        completions="sum(IF(addressed, outcome, 0))",
        held_out_completions="sum(IF(addressed, 0, outcome))",
        variance=outcome_variance_sql(
            "count(*)", "sum(outcome)", "sum(pow(outcome, 2))"
        ),
        mean="avg(outcome)",
    )
    users_df = assignments_df.join(outcomes_df, ["campaign", "user_id"], "left").fillna(
        0, ["outcome"]
    )
    group_ratio_sql = "try_divide(addressed_logins, held_out_logins)"
    campaigns_df = users_df.groupBy("campaign").agg(*campaign_aggs)
    estimates_df = campaigns_df.selectExpr(
        "* EXCEPT (variance, mean)",
        f"held_out_completions * {group_ratio_sql} AS expected_completions",
        f"variance * addressed_logins * {group_ratio_sql} AS expected_variance",
        "try_divide(variance, mean) AS dispersion",
    )
    return with_lift_interval(estimates_df).orderBy(
        F.desc("incremental_completions"), "campaign"
    )
