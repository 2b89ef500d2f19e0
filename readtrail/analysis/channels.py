"""Marketing channel attribution, anomaly detection and referrer analysis."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from readtrail.events.fields import flatten, only
from readtrail.events.measures import measure_columns
from readtrail.functions.dates import DAY_US
from readtrail.functions.expressions import named_columns, quote
from readtrail.functions.labels import CHANNELS
from readtrail.functions.urls import url_host
from readtrail.operators.days import fill_missing_dates
from readtrail.operators.lanes import (
    hash_bucket,
    with_group_totals,
    with_running_totals,
)
from readtrail.operators.sequences import with_previous
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import (
    IS_SESSION_START,
    MODULE_COMPLETION,
    PAGE_VIEW,
    SESSION_START,
    SESSION_KEYS,
)

UNATTRIBUTED_CHANNEL = "Unattributed"

_REMOVAL_EFFECT_SCHEMA = pa.schema(
    {
        "channel_group": pa.string(),
        "touches": pa.int64(),
        "removal_effect": pa.float64(),
        "credited_completions": pa.float64(),
    }
)


def _extract_touches_and_completions(events: DataFrame) -> DataFrame:
    """Return distinct session starts and completions per user. Completions have a null channel."""
    return (
        flatten(
            only(events, SESSION_START, MODULE_COMPLETION),
            "event_name",
            "channel_group",
            having=["user_pseudo_id", "event_timestamp"],
        )
        .selectExpr(
            "user_pseudo_id",
            "event_timestamp",
            f"IF({IS_SESSION_START}, channel_group, NULL) AS channel",
        )
        .distinct()
    )


def _aggregate_lookback_windows(
    journey_events: DataFrame, lookback_us: int
) -> DataFrame:
    """Return the first touch, last touch and per-channel ``touches`` for each completion.

    Avoids joining completions to touches, which would be quadratic for a shared cookie. Instead,
    each completion adds two boundary rows to the user's timeline, at the start and end of its
    lookback window, and its touch counts are the difference between the running counts there.
    """
    timeline = journey_events.selectExpr(
        "*", "explode(IF(channel IS NULL, array(-1, 1), array(0))) AS edge"
    ).selectExpr("*", f"event_timestamp - IF(edge < 0, {lookback_us}, 0) AS at")
    touch_expr = "IF(edge = 0, struct(at, channel), NULL)"
    running_counts = {
        f"seen_{index}": ("sum", f"int(channel <=> {quote(channel)})")
        for index, channel in enumerate(CHANNELS)
    }
    boundaries = with_running_totals(
        timeline,
        ["user_pseudo_id"],
        order=["at", "edge", "channel"],
        so_far={**running_counts, "latest": ("max", touch_expr)},
        from_here={"upcoming": ("min", touch_expr)},
    ).filter("edge != 0")
    return boundaries.groupBy("user_pseudo_id", "event_timestamp").agg(
        *named_columns(
            first_channel="max(IF(edge < 0, upcoming.channel, NULL))",
            last_channel="max(IF(edge > 0, latest.channel, NULL))",
            touches=f"array({', '.join(f'sum(edge * {name})' for name in running_counts)})",
            all_touches=f"sum(edge * ({' + '.join(running_counts)}))",
        )
    )


def completion_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute module completions to channels using first-touch, last-touch and linear models.

    A touch is a session start by the same user within the lookback window. Completions with no
    touches go to ``Unattributed``, so each column sums to the total number of completions.
    """
    journey_events = _extract_touches_and_completions(read_events(spark, data_dir))
    touch_map_expr = (
        f"map_from_arrays(array({', '.join(map(quote, CHANNELS))}), touches)"
    )
    credit_map_expr = (
        f"IF(all_touches = 0, map({quote(UNATTRIBUTED_CHANNEL)}, 1L), {touch_map_expr})"
    )
    return (
        _aggregate_lookback_windows(journey_events, lookback_days * DAY_US)
        .selectExpr("*", f"explode({credit_map_expr}) AS (channel_group, own_touches)")
        .filter("own_touches > 0")
        .groupBy("channel_group")
        .agg(
            *named_columns(
                first_touch="count_if(all_touches = 0 OR first_channel = channel_group)",
                last_touch="count_if(all_touches = 0 OR last_channel = channel_group)",
                linear_credit="sum(own_touches / greatest(all_touches, 1))",
            )
        )
    )


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``previous`` to ``channel``, split by whether the journey completed.

    A journey is a user's session starts up to their first completion. ``previous`` is null for the
    first touch.
    """
    journey_events = with_group_totals(
        materialise(_extract_touches_and_completions(events)),
        ["user_pseudo_id"],
        hash_bucket("event_timestamp"),
        completed_us=("min", "IF(channel IS NULL, event_timestamp, NULL)"),
    )
    touches = journey_events.filter(
        "channel IS NOT NULL AND coalesce(event_timestamp <= completed_us, true)"
    ).selectExpr("* EXCEPT (completed_us)", "completed_us IS NOT NULL AS completed")
    return (
        with_previous(touches, ["user_pseudo_id", "completed"], "channel")
        .groupBy("previous", "channel", "completed")
        .agg(*named_columns(moves="count(*)"))
    )


def _compute_removal_effects(transitions: list[Row]) -> list[dict]:
    """Solve the absorbing Markov chain with all channels, then with each channel removed."""
    channels = sorted({row.channel for row in transitions})
    num_channels = len(channels)
    start_counts, touch_counts, completion_counts = np.zeros((3, num_channels))
    transition_counts = np.zeros((num_channels, num_channels))
    for row in transitions:
        target_index = channels.index(row.channel)
        touch_counts[target_index] += row.moves
        # For completed journeys, a channel's inflow minus its outflow is the number ending there.
        completion_counts[target_index] += row.moves * row.completed
        if row.previous is None:
            start_counts[target_index] += row.moves
        else:
            transition_counts[channels.index(row.previous), target_index] += row.moves
            completion_counts[channels.index(row.previous)] -= row.moves * row.completed

    def compute_expected_completions(mask: np.ndarray) -> float:
        coefficients = (
            np.diag(touch_counts[mask]) - transition_counts[np.ix_(mask, mask)]
        )
        return start_counts[mask] @ np.linalg.solve(
            coefficients, completion_counts[mask]
        )

    rows = [
        {"channel_group": name, "touches": int(n)}
        for name, n in zip(channels, touch_counts)
    ]
    if completion_counts.any():
        baseline = compute_expected_completions(np.ones(num_channels, dtype=bool))
        effects = [
            1 - compute_expected_completions(mask) / baseline
            for mask in ~np.eye(num_channels, dtype=bool)
        ]
        for row, effect in zip(rows, effects):
            row["removal_effect"] = effect
            row["credited_completions"] = (
                completion_counts.sum() * effect / sum(effects)
            )
    return rows


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Markov attribution: the share of completions lost if each channel were removed.

    Journeys are modelled as a first-order Markov chain. Only the transition counts are collected
    and solved on the driver; for seven channels that is at most 112 rows at any data volume.
    """
    transitions = count_journey_transitions(read_events(spark, data_dir)).collect()
    effects = pa.Table.from_pylist(
        _compute_removal_effects(transitions), _REMOVAL_EFFECT_SCHEMA
    )
    return spark.createDataFrame(effects)


def count_channel_sessions(events: DataFrame) -> DataFrame:
    """Count distinct session ids started per ``channel_group`` and ``date``, omitting zeros."""
    return (
        flatten(
            only(events, SESSION_START), "channel_group", having=["date", "session_id"]
        )
        .groupBy("channel_group", "date")
        .agg(*measure_columns("sessions"))
    )


def channel_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, max_z: float = 3.0
) -> DataFrame:
    """Flag anomalies in each channel's daily sessions by z-score against a trailing baseline."""
    daily_sessions = fill_missing_dates(
        count_channel_sessions(read_events(spark, data_dir)), ["channel_group"]
    ).fillna(0)
    baseline_window = (
        Window.partitionBy("channel_group")
        .orderBy("date")
        .rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == baseline_days
    return (
        daily_sessions.withColumns(
            {
                "baseline_mean": F.when(
                    has_full_baseline, F.avg("sessions").over(baseline_window)
                ),
                "baseline_sd": F.when(
                    has_full_baseline, F.stddev_samp("sessions").over(baseline_window)
                ),
            }
        )
        .selectExpr("*", "try_divide(sessions - baseline_mean, baseline_sd) AS z_score")
        .selectExpr("*", f"coalesce(abs(z_score) > {max_z}, false) AS anomalous")
    )


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, sessions and users per external referrer host (null if unparseable)."""
    views = only(read_events(spark, data_dir), PAGE_VIEW)
    return (
        flatten(
            views,
            *SESSION_KEYS,
            "event_name",
            "page_location",
            having=["page_referrer"],
        )
        .filter("page_referrer != ''")
        .withColumns(
            {
                "referrer_host": url_host("page_referrer"),
                "own_host": url_host("page_location"),
            }
        )
        .filter("coalesce(referrer_host != own_host, true)")
        .groupBy("referrer_host")
        .agg(*measure_columns("page_views", "sessions", "users"))
    )
