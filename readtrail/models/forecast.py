"""Forecast daily sessions per channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.analysis.channels import count_channel_sessions
from readtrail.operators.days import fill_missing_dates
from readtrail.sources.tables import read_events

# The lookback for the current level and the lag for the trend are both whole numbers of weeks.
_LEVEL_DAYS = 14
_GROWTH_DAYS = 28


def forecast_sessions(
    daily_df: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Forecast the output of ``count_channel_sessions`` for ``horizon`` days after ``last_day``.

    The forecast is the site's weekday seasonality times the channel's recent level, extrapolated
    along its trend. All three are medians, so they are robust to mailings, holidays and missing
    shards. There is one row per channel and day, so the date range bounds every window's size.
    """
    date_range = (first_day, last_day + timedelta(days=horizon))
    filled_df = (
        fill_missing_dates(
            daily_df.filter(F.col("date").between(*date_range)),
            ["channel_group"],
            date_range,
        )
        .fillna(0)
        .withColumn("ahead", F.date_diff("date", F.lit(last_day)))
        .selectExpr("*", "IF(ahead <= 0, sessions, NULL) AS known")
    )
    adjusted_df = (
        filled_df.selectExpr("*", "sum(known) OVER (PARTITION BY date) AS site")
        .selectExpr("*", "median(site) OVER (PARTITION BY weekday(date)) AS pattern")
        .selectExpr("*", "try_divide(known, pattern) AS adjusted")
    )
    channel_window = "PARTITION BY channel_group"
    lagged_sql = f"lag(adjusted, {_GROWTH_DAYS}) OVER ({channel_window} ORDER BY date)"
    fitted_df = adjusted_df.selectExpr(
        "*", f"adjusted - {lagged_sql} AS gain"
    ).selectExpr(
        "*",
        f"median(IF(ahead > -{_LEVEL_DAYS}, adjusted, NULL)) OVER ({channel_window}) AS level",
        f"coalesce(median(gain) OVER ({channel_window}), 0) / {_GROWTH_DAYS} AS daily_growth",
        f"sum(known) OVER ({channel_window}) AS history",
    )
    projection_sql = f"level + daily_growth * (ahead + {(_LEVEL_DAYS - 1) / 2}D)"
    return fitted_df.filter("ahead > 0 AND history > 0").selectExpr(
        "channel_group",
        "date",
        "sessions AS actual_sessions",
        f"greatest(pattern * ({projection_sql}), 0D) AS forecast_sessions",
    )


def sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 11, 1),
    last_day: date = date(2021, 1, 17),
    horizon: int = 14,
) -> DataFrame:
    """Return forecast and actual daily sessions per channel, fitted on the given date range."""
    daily_df = count_channel_sessions(read_events(spark, data_dir))
    return forecast_sessions(daily_df, first_day, last_day, horizon)
