"""Estimate the incremental module completions from each email or paid campaign.

For campaigns with a holdout group, ``models.holdout`` measures lift directly. The event log alone
records a campaign only when a user arrives through it.

Attributing all of those users' completions would count engaged learners who would have come anyway.
Instead, each user's first day with a campaign is matched to non-campaign visitors with the same
week, device category and similar history. This measures the campaign's effect given a visit. A
campaign is also credited with the visit itself, but only to the extent that campaign traffic on
that day rose significantly above its baseline ratio to non-campaign traffic.

The estimate is observational. It assumes no unmeasured confounders, misses visits that campaigns
drive at a steady rate, and can credit a completion to several campaigns that reached the same user.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.models.intervals import with_lift_interval, outcome_variance_sql
from readtrail.operators.lookup import join_lookup
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import IS_SESSION_START, MODULE_COMPLETION, SESSION_START

CAMPAIGN_CHANNELS = ("Email", "Paid Search")

# Traffic more than this many standard deviations above baseline counts as a surge.
_SURGE_Z_THRESHOLD = 3

_STRATUM_COLUMNS = ["week", "device", "activity", "past_completions"]


def _build_user_days(
    events_df: DataFrame, history_days: int, follow_days: int
) -> DataFrame:
    """Return one row per user and day with a session start, with history and follow-up completions.

    ``prompt`` holds the campaign and channel of the day's first campaign session. The date range
    bounds the window sizes.
    """
    fields = (
        "event_name",
        "event_timestamp",
        "campaign",
        "channel_group",
        "device_category",
    )
    is_campaign_start = f"{IS_SESSION_START} AND channel_group IN {CAMPAIGN_CHANNELS}"
    start_struct = "struct(event_timestamp, struct(campaign, channel_group) AS prompt)"
    filtered_df = only(events_df, SESSION_START, MODULE_COMPLETION)
    user_days_df = (
        flatten(filtered_df, *fields, having=["user_pseudo_id", "date"])
        .groupBy("user_pseudo_id", "date")
        .agg(
            *measure_columns("starts", "cme_completions"),
            *named_columns(
                device="coalesce(min(device_category), '')",
                prompt=f"min(IF({is_campaign_start}, {start_struct}, NULL)).prompt",
            ),
        )
    )
    user_window = Window.partitionBy("user_pseudo_id").orderBy(F.unix_date("date"))

    def rolling_sum(column: str, start_offset: int, end_offset: int):
        return F.coalesce(
            F.sum(column).over(user_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    return user_days_df.withColumns(
        {
            "week": F.trunc("date", "week"),
            "activity": F.floor(F.log2(rolling_sum("starts", -history_days, 0))),
            "past_completions": F.floor(
                F.log2(rolling_sum("cme_completions", -history_days, -1) + 1)
            ),
            "outcome": rolling_sum("cme_completions", 0, follow_days - 1),
            "first_reached": F.min("date").over(
                Window.partitionBy("user_pseudo_id", "prompt")
            ),
        }
    ).filter("starts > 0")


def _aggregate_cells(user_days_df: DataFrame) -> DataFrame:
    """Aggregate user days to sufficient statistics per date, campaign and stratum."""
    return user_days_df.groupBy(
        "date",
        "prompt",
        *_STRATUM_COLUMNS,
        *named_columns(first="date = first_reached"),
    ).agg(
        *named_columns(
            users="count(*)",
            completions="sum(outcome)",
            squares="sum(pow(outcome, 2))",
            same_day="sum(cme_completions)",
        )
    )


def _estimate_incremental_shares(cells_df: DataFrame) -> DataFrame:
    """Estimate the share of each campaign's daily visitors who would not have come otherwise.

    A surge in total campaign traffic is allocated in proportion to each campaign's excess over its
    own baseline.
    """
    daily_df = cells_df.groupBy("date").agg(
        *named_columns(
            prompted="sum(IF(prompt IS NULL, 0, users))",
            unprompted="sum(IF(prompt IS NULL, users, 0))",
        )
    )
    excess_sql = "prompted - usual * unprompted"
    stddev_sql = "sqrt(usual * (prompted + unprompted))"
    surges_df = daily_df.selectExpr(
        "*", "median(try_divide(prompted, unprompted)) OVER () AS usual"
    ).selectExpr(
        "date",
        "unprompted",
        f"{stddev_sql} AS noise",
        f"IF({excess_sql} > {_SURGE_Z_THRESHOLD} * {stddev_sql}, {excess_sql}, 0) AS surge",
    )

    campaign_window = "OVER (PARTITION BY prompt)"
    baseline_ratio_sql = f"IF(count(*) {campaign_window} > 2, median(try_divide(users, unprompted)) {campaign_window}, 0)"
    surge_fraction_sql = (
        "least(coalesce(try_divide(surge, sum(rise) OVER (PARTITION BY date)), 0), 1)"
    )
    return (
        cells_df.filter("prompt IS NOT NULL")
        .groupBy("date", "prompt")
        .agg(*sum_columns("users"))
        .join(surges_df, "date")
        .selectExpr(
            "*", f"greatest(users - unprompted * {baseline_ratio_sql}, 0) AS rise"
        )
        .selectExpr(
            "date",
            "prompt",
            f"{surge_fraction_sql} * rise / users AS extra_share",
            "coalesce(try_divide(noise, surge), 0) AS relative_error",
        )
    )


def _match_controls(cells_df: DataFrame) -> DataFrame:
    """Join each campaign's treated users to the outcomes of controls in the same stratum."""
    controls_df = (
        cells_df.filter("prompt IS NULL")
        .groupBy(*_STRATUM_COLUMNS)
        .agg(*sum_columns("users", "completions", "squares", "same_day"))
        .selectExpr(
            *_STRATUM_COLUMNS,
            "completions / users AS rate",
            "same_day / users AS same_day_rate",
            "users AS controls",
            f"{outcome_variance_sql('users', 'completions', 'squares')} AS variance",
        )
    )
    incremental_aggs = named_columns(
        extra="sum(users * extra_share)",
        extra_error="sum(users * extra_share * relative_error)",
    )
    treated_df = (
        cells_df.filter("first AND prompt IS NOT NULL")
        .join(_estimate_incremental_shares(cells_df), ["date", "prompt"])
        .groupBy("prompt.campaign", "prompt.channel_group", *_STRATUM_COLUMNS)
        .agg(*sum_columns("users", "completions"), *incremental_aggs)
    )
    return join_lookup(treated_df, materialise(controls_df), _STRATUM_COLUMNS, "left")


def estimate_lift(
    events_df: DataFrame, history_days: int = 28, follow_days: int = 7
) -> DataFrame:
    """Compute ``campaign_lift`` from a DataFrame of events."""
    cells_df = materialise(
        _aggregate_cells(_build_user_days(events_df, history_days, follow_days))
    )
    variance_sql = "sum(pow(users, 2) * variance / controls) + pow(sum(extra_error * same_day_rate), 2)"
    campaigns_df = (
        _match_controls(cells_df)
        .groupBy("campaign", "channel_group")
        .agg(
            *named_columns(
                reached_users="sum(users)",
                matched_users="sum(IF(rate IS NULL, 0, users))",
                extra_visitors="sum(extra)",
                completions="sum(IF(rate IS NULL, 0, completions))",
                expected_completions="sum(users * rate - extra * same_day_rate)",
                dispersion="try_divide(sum(users * variance), sum(users * rate))",
                expected_variance=variance_sql,
            )
        )
    )
    sort_columns = F.desc("incremental_completions"), "campaign", "channel_group"
    return with_lift_interval(campaigns_df).orderBy(*sort_columns)


def campaign_lift(
    spark: SparkSession, data_dir: str, history_days: int = 28, follow_days: int = 7
) -> DataFrame:
    """Estimate each campaign's incremental completions, with a 95% confidence interval.

    Completions are counted for ``follow_days`` from a user's first visit via the campaign. Users
    with no comparable control, such as those on a shared cookie, count as reached but not matched.
    Email and paid visits without a campaign name are reported under a null campaign.
    """
    return estimate_lift(read_events(spark, data_dir), history_days, follow_days)
