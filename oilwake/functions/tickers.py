"""Helpers for ticker symbols in the price provider's format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName, as_column
from oilwake.functions.text import strip_text
from oilwake.markets import JP, TOKYO_SUFFIX, US


def market_from_ticker(ticker: ColumnOrName = "ticker") -> Column:
    """Return ``JP`` if the ticker has the Tokyo suffix (uppercase only), otherwise ``US``."""
    return F.when(as_column(ticker).endswith(TOKYO_SUFFIX), JP).otherwise(US)


def is_valid_code(code: ColumnOrName) -> Column:
    """Check that a Tokyo securities code is exactly four digits. Full-width digits are allowed."""
    return as_column(code).rlike(r"(?U)\A\d{4}\z")


def jp_ticker(code: ColumnOrName) -> Column:
    """Convert a Tokyo code to a ticker (``7203`` to ``7203.T``), returning null if invalid."""
    return F.when(is_valid_code(code), F.concat(code, F.lit(TOKYO_SUFFIX)))


def us_ticker(symbol: ColumnOrName) -> Column:
    """Convert a US symbol to a ticker (``BRK.B`` to ``BRK-B``), returning null if blank."""
    return F.nullif(F.translate(strip_text(symbol), ".", "-"), F.lit(""))
