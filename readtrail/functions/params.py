"""Accessors for ``event_params``, an array of key-value structs with four typed value fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readtrail.functions.expressions import quote

VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")


def param(key: str, slot: str, strict: bool = False) -> Column:
    """Return value field ``slot`` of the first entry with ``key``, or null if the key is missing.

    With ``strict``, the query fails if an event has duplicates of this key. Other keys may repeat.

    The lookup uses the array position rather than a ``filter`` lambda. This lets Parquet prune the
    other three value fields, including the large strings, and keeps the lookup in codegen.
    """
    if slot not in VALUE_FIELDS:
        raise ValueError(f"slot must be one of {VALUE_FIELDS}, not {slot!r}")
    position = f"int(array_position(event_params.key, {quote(key)}))"
    value = F.expr(f"get(event_params.value.{slot}, {position} - 1)")
    if not strict:
        return value
    duplicate_error = F.raise_error(
        F.lit(f"an event holds parameter {key!r} more than once")
    )
    return F.when(repeats_param(key), duplicate_error).otherwise(value)


def repeats_param(key: str) -> Column:
    """Check whether the event has multiple entries for ``key``, regardless of their values."""
    other_key_count = f"array_size(array_remove(event_params.key, {quote(key)}))"
    return F.expr(
        f"coalesce(array_size(event_params.key) - {other_key_count} > 1, false)"
    )


def param_entries() -> Column:
    """Return the number of event parameters, or 0 for a null array. Reads only the keys."""
    return F.expr("bigint(coalesce(array_size(event_params.key), 0))")
