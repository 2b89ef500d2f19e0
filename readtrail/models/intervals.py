"""Confidence intervals for completion counts relative to a control group baseline."""

from pyspark.sql import DataFrame

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def outcome_variance_sql(user_count: str, total: str, sum_squares: str) -> str:
    """Return SQL for the sample variance of per-user counts, or Poisson variance for one user."""
    return f"IF({user_count} > 1, ({sum_squares} - pow({total}, 2) / {user_count}) / ({user_count} - 1), {total})"


def with_lift_interval(df: DataFrame) -> DataFrame:
    """Add the lift, ``completions`` minus ``expected_completions``, and its score interval.

    The interval covers every true count consistent with the observed one, given the control group's
    ``dispersion`` (variance-to-mean ratio) and the baseline's ``expected_variance``. Unlike an
    interval based on a campaign's own residuals, it does not collapse when there are no completions.
    """
    dispersion = "IF(dispersion > 0, dispersion, 1)"
    lift = "completions - expected_completions"
    shift = f"{_Z_95**2 / 2}D * {dispersion}"
    margin = f"{_Z_95}D * sqrt({dispersion} * (completions + {shift} / 2) + expected_variance)"
    return df.selectExpr(
        "* EXCEPT (dispersion, expected_variance)",
        f"{lift} AS incremental_completions",
        f"{lift} + {shift} - {margin} AS interval_low",
        f"{lift} + {shift} + {margin} AS interval_high",
    )
