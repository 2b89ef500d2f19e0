"""Fill date gaps in daily metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_dates(
    daily_df: DataFrame,
    keys: Sequence[str] = (),
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Return a row for every key and ``date`` in the range, with null metrics on the added rows.

    ``date_range`` defaults to the input's minimum and maximum dates, and must cover all rows. The
    input has one row per key and date for only a few keys, so it fits in a single partition.
    """
    global_window = Window.partitionBy()
    start_date, end_date = (
        map(F.lit, date_range)
        if date_range
        else (agg_func("date").over(global_window) for agg_func in (F.min, F.max))
    )
    key_window = Window.partitionBy(*keys).orderBy("date")
    intervals_df = daily_df.withColumns(
        {
            "_from": F.nvl2(F.lag("date").over(key_window), "date", start_date),
            "_to": F.coalesce(F.date_sub(F.lead("date").over(key_window), 1), end_date),
        }
    )
    metric_columns = [
        column for column in daily_df.columns if column not in (*keys, "date")
    ]
    return intervals_df.selectExpr(
        "*", "explode(sequence(_from, _to)) AS _day"
    ).selectExpr(
        *keys,
        "_day AS date",
        *(f"IF(_day = date, {name}, NULL) AS {name}" for name in metric_columns),
    )
