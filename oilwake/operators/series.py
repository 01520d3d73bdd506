"""Window helpers for time series that have one row per date."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName
from oilwake.functions.numeric import simple_return


def date_window(*partition_by: str) -> WindowSpec:
    """Return a date-ordered window partitioned by the given columns, or by ticker by default."""
    return Window.partitionBy(*partition_by or ["ticker"]).orderBy("date")


def cumulative_window(*partition_by: str) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return date_window(*partition_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def bar_number() -> Column:
    """Return a bar's 1-based row number within its ticker's history."""
    return F.row_number().over(date_window())


def lag_bars(column: ColumnOrName, periods: int = 1) -> Column:
    return F.lag(column, periods).over(date_window())


def lead_bars(column: ColumnOrName, periods: int = 1) -> Column:
    return F.lead(column, periods).over(date_window())


def past_return(periods: int = 1) -> Column:
    return simple_return("close", lag_bars("close", periods))


def forward_return(periods: int) -> Column:
    return simple_return(lead_bars("close", periods), "close")


def latest_bars(bars: DataFrame, count: int = 1) -> DataFrame:
    """Return each ticker's last ``count`` bars, reusing the sort order of its other windows."""
    annotated = bars.withColumn("_followed", lead_bars("date", count))
    return annotated.filter(F.col("_followed").isNull()).drop("_followed")


def with_streak(bars: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Add the run length of equal ``value_column`` values ending at each bar."""
    is_unchanged = F.col(value_column).eqNullSafe(lag_bars(value_column))
    annotated = bars.withColumns({"_bar": bar_number(), "_continues": is_unchanged})
    streak_start = F.max(F.when(F.col("_continues"), 1).otherwise(F.col("_bar"))).over(
        cumulative_window()
    )
    return annotated.withColumn(output_column, F.col("_bar") - streak_start + 1).drop(
        "_bar", "_continues"
    )
