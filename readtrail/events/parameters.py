"""Jobs that unnest and profile all event parameters in the log, regardless of key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.events.measures import measure_columns
from readtrail.functions.expressions import named_columns
from readtrail.functions.params import VALUE_FIELDS
from readtrail.operators.lanes import hash_bucket, with_group_totals
from readtrail.sources.tables import read_events
from readtrail.sources.workspace import materialise

# Whether a row of _entries() is its key's first occurrence in the event; null if the key is null.
_IS_FIRST_KEY_OCCURRENCE = "array_position(keys, param_key) = param_position"


def _entries(events: DataFrame, *columns: str, keep_empty: bool = False) -> DataFrame:
    """Explode parameters to one row per entry, keeping ``columns`` and all the event's keys."""
    explode_function = "posexplode_outer" if keep_empty else "posexplode"
    return (
        events.selectExpr(*columns, "event_params", "event_params.key AS keys")
        .selectExpr(
            *columns, "keys", f"{explode_function}(event_params) AS (index, entry)"
        )
        .selectExpr(
            *columns,
            "keys",
            "index + 1L AS param_position",
            "entry.key AS param_key",
            "entry.value.*",
        )
    )


def unnest_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parameters in long format, one row per entry, for ad hoc queries on any key."""
    columns = ("shard_date", "event_name", "event_timestamp", "user_pseudo_id")
    return _entries(read_events(spark, data_dir), *columns).drop("keys")


def floating_param_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and mean of float and double parameters, per event name.

    Only the first entry of each key is used. NaN and infinite values are excluded.
    """
    finite_values = (
        _entries(read_events(spark, data_dir), "event_name")
        .filter(
            f"coalesce(float_value, double_value) IS NOT NULL AND {_IS_FIRST_KEY_OCCURRENCE}"
        )
        .unpivot(
            ["event_name", "param_key"],
            ["float_value", "double_value"],
            "slot",
            "reading",
        )
        .filter("abs(reading) < double('infinity')")
    )
    return finite_values.groupBy("event_name", "param_key", "slot").agg(
        *named_columns(
            readings="count(*)",
            min_value="min(reading)",
            max_value="max(reading)",
            mean_value="avg(reading)",
        )
    )


def repeated_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameter keys duplicated within an event, and count how often their values conflict.

    Looking up such a key is ambiguous; ``param(key, slot, strict=True)`` rejects ambiguous lookups.
    """
    value_fields_sql = ", ".join(f"entry.value.{field}" for field in VALUE_FIELDS)
    duplicate_keys = (
        read_events(spark, data_dir)
        .filter(
            "array_size(array_distinct(event_params.key)) < array_size(event_params.key)"
        )
        .selectExpr("*", "explode(array_distinct(event_params.key)) AS param_key")
        .selectExpr(
            "*", "filter(event_params, entry -> entry.key = param_key) AS entries"
        )
        .filter("array_size(entries) > 1")
        .selectExpr(
            "*",
            f"array_distinct(transform(entries, entry -> struct({value_fields_sql}))) AS values",
        )
    )
    return duplicate_keys.groupBy("event_name", "param_key").agg(
        *named_columns(
            events="count(*)",
            conflicting_events="count_if(array_size(values) > 1)",
            max_entries="bigint(max(array_size(entries)))",
        )
    )


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event name's parameters: coverage, value fields used, and first and last shard.

    Falling coverage, or values in a second value field, indicate drift in the site's tagging.
    """
    is_first_null_key = "array_size(array_compact(slice(keys, 1, int(param_position)))) = param_position - 1"
    value_field_counts = {
        field.replace("value", "entries"): f"count({field})" for field in VALUE_FIELDS
    }
    # Each event is also counted under its first entry, so the same scan yields the event totals.
    # An event without entries gets a placeholder row for this, with a null shard_date.
    entries = _entries(
        read_events(spark, data_dir), "event_name", "shard_date", keep_empty=True
    ).withColumn("shard_date", F.expr("IF(param_position IS NULL, NULL, shard_date)"))
    param_counts = entries.groupBy("event_name", "param_key").agg(
        *named_columns(
            entries="count(param_position)",
            events=f"count_if(coalesce({_IS_FIRST_KEY_OCCURRENCE}, {is_first_null_key}))",
            led_events="count_if(coalesce(param_position, 1) = 1)",
            **value_field_counts,
        ),
        *measure_columns("first_shard", "last_shard"),
    )
    counts_with_totals = with_group_totals(
        materialise(param_counts),
        ["event_name"],
        hash_bucket("param_key"),
        all_events=("sum", "led_events"),
    )
    return counts_with_totals.filter("entries > 0").selectExpr(
        "event_name",
        "param_key",
        "entries",
        "events",
        "events / all_events AS coverage",
        *value_field_counts,
        "first_shard",
        "last_shard",
    )
