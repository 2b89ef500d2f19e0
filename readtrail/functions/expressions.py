"""Helpers for building Spark column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: Column | str) -> list[Column]:
    """Return one aliased column per keyword, in order. Strings are parsed as Spark SQL."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column under its own name, to roll partial totals up to a coarser grain."""
    return named_columns(**{name: f"sum({name})" for name in names})


def quote(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def first_match(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the first non-null branch value whose condition is true, otherwise ``default``."""
    return F.coalesce(
        *(F.when(condition, value) for condition, value in branches), F.lit(default)
    )
