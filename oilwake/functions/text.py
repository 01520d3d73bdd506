"""Text: Unicode-aware stripping, placeholder removal and word splitting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName, as_column

# What exported sheets hold where a value is missing.
MISSING_MARKERS = ("nan", "None", "NaN")

# Decorations of a sector heading: edit or footnote links, and a member count such as （10銘柄）.
# A bracket that never closes is captured and put back, so that it is scanned only once.
_BRACKETED_LINK = r"\[[^\]\n]*+\]|(\[[^\]\n]*+)"
_MEMBER_COUNT = r"(?U)[（(]\d+銘柄[）)]"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))
_WORD = r"[\p{L}\p{N}]+"


def strip_text(text: ColumnOrName) -> Column:
    """Remove Unicode white space from both ends; ``trim`` leaves tabs, U+00A0 and U+3000."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Turn each run of Unicode white space into one space and strip the ends."""
    return F.trim(F.regexp_replace(text, f"[{_WHITE_SPACE}]+", " "))


def normalise_header(name: ColumnOrName) -> Column:
    """The spelling under which a column is looked up: ``GICS Sector`` gives ``gics_sector``."""
    return F.translate(F.lower(name), " ", "_")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_missing_text(
    text: ColumnOrName, markers: Iterable[str] = MISSING_MARKERS
) -> Column:
    """Replace null and the spellings of "missing" with the empty string."""
    text = as_column(text)
    return null_to_empty(F.when(~text.isin(*markers), text))


def clean_heading(heading: ColumnOrName) -> Column:
    """The sector name in a page heading: ``食品（10銘柄）[編集]`` gives ``食品``."""
    without_links = F.regexp_replace(heading, _BRACKETED_LINK, "$1")
    return strip_text(F.regexp_replace(without_links, _MEMBER_COUNT, ""))


def words(text: ColumnOrName) -> Column:
    """The runs of letters and digits, lower-cased, in order; none for null."""
    runs = F.regexp_extract_all(null_to_empty(text), F.lit(_WORD), 0)
    return F.transform(runs, lambda run: F.lower(run))


def string_array_literal(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")
