"""Date and timestamp parsing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName
from oilwake.functions.text import string_array_literal

_SECONDS_PER_DAY = 86_400

# Month names and time zone offsets as defined by RFC 822.
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_ZONES = {
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}
_RFC_822 = (
    r"\A(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN)\s*+,?\s*+)?"
    r"(\d\d?)\s+([A-Z]{3})\s+(\d{4}|\d\d)\s+"
    r"(\d\d?):(\d\d)(?::(\d\d))?\s+"
    r"([A-Z]{1,3}|[+-](?:[01]\d|2[0-3])[0-5]\d)\z"
)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def to_trade_date(timestamp_str: ColumnOrName) -> Column:
    """Extract the exchange-local date from a timestamp string, ignoring the time and offset."""
    return parse_iso_date(F.substring(timestamp_str, 1, 10))


def parse_rfc822(text: ColumnOrName) -> Column:
    """Parse a feed timestamp like ``Fri, 30 Aug 2024 08:39:00 EDT``, returning null if invalid."""
    # Extract all fields as a comma-separated string in one match. Other formats yield empty fields.
    parts = F.regexp_replace(
        F.upper(text), rf"{_RFC_822}|(?s)\A.*", "$1,$2,$3,$4,$5,$6,$7"
    )
    day, month, year, hour, minute, second, zone = (
        F.split(parts, ",")[i] for i in range(7)
    )
    century = F.when(F.length(year) == 4, 0).when(year < "50", 2000).otherwise(1900)
    wall_clock_ts = F.try_make_timestamp(
        F.nullif(century + year.try_cast("int"), F.lit(0)),
        F.array_position(string_array_literal(_MONTHS), month).cast("int"),
        day.try_cast("int"),
        hour.try_cast("int"),
        minute.try_cast("int"),
        F.coalesce(second.try_cast("int"), F.lit(0)),
        F.lit("UTC"),
    )
    return F.timestamp_seconds(F.unix_seconds(wall_clock_ts) - _offset_seconds(zone))


def _offset_seconds(zone: Column) -> Column:
    offsets = F.map_from_arrays(
        string_array_literal(_ZONES), string_array_literal(_ZONES.values())
    )
    hhmm = F.coalesce(F.try_element_at(offsets, zone), zone).try_cast("int")
    return (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60
