"""Decomposition of engagement rate changes into mix and rate effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.fields import flatten
from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns, sum_columns
from readtrail.sources.tables import REPORTING_DAY, ShardRange, read_events
from readtrail.sources.workspace import materialise
from readtrail.vocabulary import ENGAGEMENT_THRESHOLD_MS, SESSION_KEYS

# Maps each dimension to the event field that determines a visit's segment.
DIMENSIONS = {"medium": "medium", "device": "device_category", "country": "country"}


def _aggregate_segments(events: DataFrame, current_period: ShardRange) -> DataFrame:
    """Count visits and engaged visits per segment for the previous and current periods."""
    fields = list(DIMENSIONS.values())
    # Pre-aggregate so that min() on strings does not force a sort of the raw events.
    visits = (
        flatten(
            events, "shard_date", "engagement_time_msec", *fields, having=SESSION_KEYS
        )
        .groupBy(
            *named_columns(is_current=f"shard_date >= '{current_period.first}'"),
            *SESSION_KEYS,
            *fields,
        )
        .agg(*measure_columns("engagement_ms"))
        .groupBy("is_current", *SESSION_KEYS)
        .agg(
            *named_columns(engaged=f"sum(engagement_ms) > {ENGAGEMENT_THRESHOLD_MS}"),
            *named_columns(
                **{name: f"min({field})" for name, field in DIMENSIONS.items()}
            ),
        )
    )
    count_columns = named_columns(
        previous_visits="count_if(NOT is_current)",
        current_visits="count_if(is_current)",
        previous_engaged="count_if(engaged AND NOT is_current)",
        current_engaged="count_if(engaged AND is_current)",
    )
    segment_visits = visits.unpivot(
        ["is_current", "engaged"], list(DIMENSIONS), "dimension", "segment"
    )
    return segment_visits.groupBy("dimension", "segment").agg(*count_columns)


def explain_engagement_change(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, days: int = 30
) -> DataFrame:
    """Decompose the change in engagement rate into rate and mix effects per segment.

    Compares the last ``days`` days with the preceding period of equal length. ``rate_effect`` is
    the contribution of a segment's rate change, in percentage points, and ``mix_effect`` that of
    its change in visit share. Within a dimension they sum to the total change. Both are null if
    either period has no visits.
    """
    events = read_events(spark, data_dir, ShardRange.ending(as_of, 2 * days))
    segments = materialise(_aggregate_segments(events, ShardRange.ending(as_of, days)))
    totals = (
        segments.filter("dimension = 'medium'")
        .agg(*sum_columns(*segments.columns[2:]))
        .first()
    )

    periods = ("previous", "current")
    rates = [
        F.try_divide(100 * F.col(f"{period}_engaged"), f"{period}_visits")
        for period in periods
    ]
    total_visits = [F.lit(totals[f"{period}_visits"] or 0) for period in periods]
    shares = [
        F.try_divide(f"{period}_visits", total)
        for period, total in zip(periods, total_visits)
    ]
    scaled_engaged = [
        F.lit(100 * (totals[f"{period}_engaged"] or 0)) for period in periods
    ]
    mean_overall_rate = sum(map(F.try_divide, scaled_engaged, total_visits)) / 2
    previous_rate = F.coalesce(*rates)
    current_rate = F.coalesce(*reversed(rates))
    return segments.select(
        *segments.columns[:4],
        *named_columns(
            previous_rate_pct=rates[0],
            current_rate_pct=rates[1],
            rate_effect=(current_rate - previous_rate) * sum(shares) / 2,
            mix_effect=(shares[1] - shares[0])
            * ((previous_rate + current_rate) / 2 - mean_overall_rate),
        ),
    )
