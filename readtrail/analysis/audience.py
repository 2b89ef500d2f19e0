"""Audience segmentation, active users, cohort retention and identity stitching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import week_start
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.operators.days import fill_missing_dates
from readtrail.operators.graphs import connected_components
from readtrail.operators.lanes import hash_bucket, with_group_totals
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import SESSION_KEYS

# Maps each cube dimension to the bit it sets in ``rolled_up`` when it is aggregated away.
CUBE_DIMENSIONS = {"platform": 4, "device_category": 2, "country": 1}

ACTIVE_USER_DAYS = (1, 7, 30)


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience and engagement metrics for every platform, device and country combination.

    Subtotals use exact distinct counts. ``rolled_up`` is a bitmask of the rolled-up dimensions
    (platform 4, device 2, country 1), which distinguishes a subtotal from a null dimension value.

    A plain cube with two distinct counts shuffles each row up to 24 times. Instead, the few cells
    of each id are co-located first and then expanded to the eight grouping sets within the task.
    """
    dimensions = list(CUBE_DIMENSIONS)
    metrics = ("events", "engagement_ms", "cme_completions")
    events = flatten(
        read_events(spark, data_dir),
        *dimensions,
        *SESSION_KEYS,
        "event_name",
        "engagement_time_msec",
    )
    cells = events.groupingSets(
        [(*dimensions, key) for key in SESSION_KEYS], *dimensions, *SESSION_KEYS
    ).agg(
        *named_columns(by_user="grouping(session_id) = 1"), *measure_columns(*metrics)
    )
    rollup_exprs = {
        name: f"IF(rolled_up & {bit} = 0, {name}, NULL)"
        for name, bit in CUBE_DIMENSIONS.items()
    }
    totals_by_id = (
        cells.repartition(*SESSION_KEYS)
        .selectExpr(
            "*", f"explode(sequence(0L, {sum(CUBE_DIMENSIONS.values())})) AS rolled_up"
        )
        .groupBy(*SESSION_KEYS, "rolled_up", *named_columns(**rollup_exprs))
        .agg(
            *named_columns(
                **{name: f"sum({name}) FILTER (WHERE by_user)" for name in metrics}
            )
        )
    )
    return totals_by_id.groupBy("rolled_up", *dimensions).agg(
        *named_columns(
            events="sum(events)",
            users="count(user_pseudo_id)",
            sessions="count(session_id)",
        ),
        *sum_columns("engagement_ms", "cme_completions"),
    )


def _read_user_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(read_events(spark, data_dir), having=["user_pseudo_id", "date"])


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    # One row per user and week, so the number of weeks bounds the partitions of both windows.
    active_weeks = (
        _read_user_dates(spark, data_dir)
        .select("user_pseudo_id", week_start("date").alias("week"))
        .distinct()
    )
    cohorts = (
        active_weeks.selectExpr(
            "*", "min(week) OVER (PARTITION BY user_pseudo_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            *named_columns(weeks_since="date_diff(week, cohort_week) DIV 7"),
        )
        .agg(*named_columns(active_users="count(*)"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_users"
        )
    )
    return cohorts.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users and stickiness for every date.

    Uses a running sum of deltas to avoid duplicating users for every window they fall in. Each
    active day emits +1, then -1 at window expiry or the user's next active day, whichever is first.
    """
    next_day = F.lead("date").over(Window.partitionBy("user_pseudo_id").orderBy("date"))
    deltas = (
        _read_user_dates(spark, data_dir)
        .distinct()
        .withColumn("next_day", next_day)
        .selectExpr("*", f"explode(array{ACTIVE_USER_DAYS}) AS days")
        .selectExpr(
            "days",
            "stack(2, date, 1, least(next_day, date + days), -1) AS (date, change)",
        )
    )
    delta_exprs = {
        f"users_{days}d": f"sum(IF(days = {days}, change, 0))"
        for days in ACTIVE_USER_DAYS
    }
    daily_deltas = (
        deltas.groupBy("date")
        .agg(*named_columns(**delta_exprs, active="any(change > 0)"))
        .selectExpr("*", "max(IF(active, date, NULL)) OVER () AS last_day")
        .filter("date <= last_day")
        .select("date", *delta_exprs)
    )
    return (
        fill_missing_dates(daily_deltas)
        .selectExpr(
            "date",
            *(f"sum({name}) OVER (ORDER BY date) AS {name}" for name in delta_exprs),
        )
        .selectExpr("*", "try_divide(users_1d, users_30d) AS stickiness")
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each cookie in ``events`` to a person. See ``identity_stitching``."""
    # A one-letter prefix prevents collisions between cookie ids and login ids.
    edges = materialise(
        flatten(events, "user_id", having=["user_pseudo_id"])
        .distinct()
        .selectExpr(
            "'c' || user_pseudo_id AS source", "'l' || nullif(user_id, '') AS target"
        )
    )
    components = connected_components(edges.filter("target IS NOT NULL"))
    anonymous_nodes = edges.filter("target IS NULL").selectExpr(
        "source AS node", "NULL AS component"
    )
    identities = materialise(
        components.union(anonymous_nodes)
        .groupBy("node")
        .agg(*named_columns(person="coalesce(max(component), node)"))
        .selectExpr(
            "person",
            "IF(startswith(node, 'c'), substr(node, 2), NULL) AS user_pseudo_id",
        )
    )
    # Login rows have no cookie id to bucket on, so pre-aggregate them per person to avoid skew.
    person_totals = with_group_totals(
        identities.groupBy("person", "user_pseudo_id").agg(
            *named_columns(ids="count(*)")
        ),
        ["person"],
        hash_bucket("user_pseudo_id"),
        person_key=("min", "user_pseudo_id"),
        cookies=("sum", "IF(user_pseudo_id IS NULL, 0, ids)"),
        logins=("sum", "IF(user_pseudo_id IS NULL, ids, 0)"),
    )
    return person_totals.filter("user_pseudo_id IS NOT NULL").drop("person", "ids")


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cookie to a person, so that a learner on several devices is counted once.

    A person is a connected component of the cookie-login graph, keyed by its smallest cookie id.
    As a result, everyone who logged in on a shared workstation is merged into one person.
    """
    return stitch_identities(read_events(spark, data_dir))
