"""Aggregates that return null for undefined statistics instead of an error or a spurious value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PAIRS = 3


def is_non_constant(col_name: str) -> Column:
    """Check whether a column has at least two distinct values.

    Compares min and max, because a variance merged from partial aggregates can be slightly above
    zero for a constant column.
    """
    return F.max(col_name) > F.min(col_name)


def correlation(y: str, x: str) -> Column:
    """Compute the Pearson correlation of two columns, which must be null on the same rows.

    Returns null if there are fewer than three pairs or either column is constant.
    """
    coefficient = F.try_divide(
        F.covar_pop(y, x), F.stddev_pop(y) * F.sqrt(F.var_pop(x))
    )
    return F.when(_can_fit(x) & is_non_constant(y), coefficient)


def slope(y: str, x: str) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``, fitted with an intercept.

    Returns null for fewer than three pairs or a constant ``x``, and exactly 0 for a constant ``y``.
    """
    coefficient = F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    return F.when(_can_fit(x), F.when(is_non_constant(y), coefficient).otherwise(0.0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def _can_fit(x: str) -> Column:
    return (F.count(x) >= MIN_PAIRS) & is_non_constant(x)
