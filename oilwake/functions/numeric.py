"""Numeric helpers: finiteness checks, parsing, returns and comparisons with a tolerance."""

import functools
import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName, as_column
from oilwake.functions.text import strip_text

# Values within this tolerance count as equal, so floating-point error never triggers a signal.
TOLERANCE = 1e-7

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, returning null for null input.

    Relies on Spark ordering NaN above infinity.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and greater than zero. A plain ``> 0`` would accept NaN."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate a double toward zero, returning null if it is non-finite or overflows 64 bits."""
    value = as_column(value)
    return F.when(value < 2.0**63, value.try_cast("bigint"))


def fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round off floating-point error. Spark's ``round`` converts via strings and is much slower."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null if invalid.

    Accepts surrounding whitespace, a sign, an exponent and any Unicode decimal digits. Rejects the
    extra formats that Spark's cast allows, such as ``5d``, ``0x1p3`` or ``nan``.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, *_build_digit_translation())
    normalized = strip_text(F.when(is_ascii, as_column(text)).otherwise(translated))
    return finite_or_null(F.regexp_extract(normalized, _DECIMAL, 0).try_cast("double"))


def simple_return(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change from ``previous``, or null unless both values are positive."""
    value = as_column(value)
    previous = as_column(previous)
    return F.when((value > 0) & (previous > 0), value / previous - 1)


def is_above(value: ColumnOrName, threshold: ColumnOrName | float) -> Column:
    """Check whether ``value`` is above ``threshold`` by more than ``TOLERANCE``."""
    return as_column(value) - as_column(threshold) > TOLERANCE


def is_below(value: ColumnOrName, threshold: ColumnOrName | float) -> Column:
    """Check whether ``value`` is below ``threshold`` by more than ``TOLERANCE``."""
    return as_column(value) - as_column(threshold) < -TOLERANCE


@functools.cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode))))
    return digits, "".join(str(int(digit)) for digit in digits)
