"""Rounded rates and means. Arguments are integer-valued SQL expressions, usually column names.

Floating-point rounding is wrong for ties with no exact binary representation: 100 * 23 / 4000 is
exactly 0.575, but the nearest double is slightly lower. These functions round with integer
arithmetic instead, so results match a manual calculation regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Return the ratio rounded half away from zero, or null if ``denominator`` is zero."""
    scale = 10**digits
    dividend = f"CAST({numerator} AS decimal(32, 0))"
    divisor = f"CAST(nullif({denominator}, 0) AS decimal(32, 0))"
    rounding_term = f"IF({dividend} < 0, -1, 1) * abs({divisor})"
    return F.expr(
        f"(({2 * scale} * {dividend} + {rounding_term}) DIV (2 * {divisor})) / {scale}D"
    )


def percent(part: str, total: str, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``. The result is not clamped to [0, 100]."""
    return rounded_ratio(f"100L * ({part})", total, digits)


def mean_seconds(total_ms: str, count: str) -> Column:
    """Return the mean duration ``total_ms / count`` in seconds, rounded to one decimal place."""
    return rounded_ratio(total_ms, f"1000L * ({count})", 1)
