"""Time series operators. A series has one row per hour or day, so its time span bounds its size."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.times import EPOCH, truncate_to_hour, timestamp_literal


def trailing_days_window(date_col: str, days: int | None = None) -> WindowSpec:
    """Return a trailing window of `days` days over a daily series, or a cumulative one if None."""
    frame_start = Window.unboundedPreceding if days is None else 1 - days
    return Window.orderBy(F.unix_date(date_col)).rangeBetween(
        frame_start, Window.currentRow
    )


def fill_calendar(series_df: DataFrame, time_col: str, step: str) -> DataFrame:
    """Fill gaps in the series with a row of nulls for each missing `step`, such as `1 DAY`."""
    calendar_df = series_df.selectExpr(
        f"explode(sequence(min({time_col}), max({time_col}), INTERVAL {step})) AS {time_col}"
    )
    return calendar_df.join(series_df, time_col, "left")


def as_of_join(
    df: DataFrame, time_col: str, series_df: DataFrame, series_time_col: str
) -> DataFrame:
    """Join each row to the latest series entry at or before its time, with no staleness limit.

    Each entry is exploded into one row per hour of its validity interval. This allows an equi-join
    on the hour, without sorting `df`.
    """
    max_series_time = series_df.agg(F.max(series_time_col)).first()[0] or EPOCH
    last_hour = truncate_to_hour(timestamp_literal(max_series_time))
    valid_hours = F.sequence(
        truncate_to_hour(series_time_col),
        F.coalesce(truncate_to_hour("_until"), last_hour),
        F.expr("INTERVAL 1 HOUR"),
    )
    hourly_df = series_df.withColumn(
        "_until", F.lead(series_time_col).over(Window.orderBy(series_time_col))
    ).withColumn("_hour", F.explode(valid_hours))
    in_interval = F.expr(
        f"{series_time_col} <= {time_col} AND ({time_col} < _until OR _until IS NULL)"
    )
    same_hour = F.least(truncate_to_hour(time_col), last_hour) == F.col("_hour")
    return df.join(hourly_df, same_hour & in_interval, "left").drop("_until", "_hour")
