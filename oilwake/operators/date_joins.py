"""Joins on time: to a daily table, to the latest earlier value, and into date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_finite
from oilwake.operators.series import date_window


def join_daily(
    rows: DataFrame, daily: DataFrame, on: str | list[str] = "date", how: str = "inner"
) -> DataFrame:
    """Join a table with at most one row per date, or per date and each of the two markets.

    The calendar bounds such a table at 36,525 rows a century however much data it summarises, which
    the planner cannot know, so it is always broadcast. The large side keeps its partitioning, and
    no crowded date is shuffled into one task.
    """
    return rows.join(F.broadcast(daily), on, how)


def join_as_of(rows: DataFrame, daily: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add each of ``values`` as last known on the row's date, and that day as ``<value>_date``.

    Every finite value in ``daily`` is carried over the days up to the next one, which turns the
    lookup into an equi-join. Rows later than the whole table look up its last day.
    """
    last_day = daily.select(F.max("date")).scalar()
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(date_window("name")), 1), last_day
    )
    carried = (
        daily.unpivot("date", list(values), "name", "value")
        .filter(is_finite("value"))
        .withColumn("until", valid_until)
        .withColumn("_day", F.explode(F.sequence("date", "until")))
    )
    known = carried.groupBy("_day").agg(
        *(
            F.max(F.when(F.col("name") == name, F.col(field))).alias(alias)
            for name in values
            for field, alias in (("value", name), ("date", f"{name}_date"))
        )
    )
    looked_up = rows.withColumn("_day", F.least("date", last_day))
    return join_daily(looked_up, known, "_day", "left").drop("_day")


def join_date_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Pair each row with every range whose ``start_date`` through ``end_date`` holds its date.

    Ranges are listed under the months they touch, so this is a hash join, not a nested loop.
    """
    months = F.sequence(_month_number("start_date"), _month_number("end_date"))
    return (
        rows.withColumn("_month", _month_number("date"))
        .join(ranges.withColumn("_month", F.explode(months)), "_month")
        .filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .drop("_month")
    )


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)
