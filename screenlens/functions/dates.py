"""Parsers for the two sites' date formats, and timestamp arithmetic independent of the session time zone.

Unrecognized formats and invalid dates return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rlike,
    timestamp_micros,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from screenlens.functions.text import collapse_space, trim_space

MICROS_PER_MINUTE = 60_000_000

_YEAR = "(?!0000)[0-9]{4}"
_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_LONG_MONTH = f"(?i:{'|'.join(_MONTHS)})"
_SHORT_MONTH = f"(?i:{'|'.join(month[:3] for month in _MONTHS)})"


def parse_review_date(text: Column | str) -> Column:
    """Parse a date like ``5 March 2021``."""
    return _parse_date_strict(
        text, f"[0-9]{{1,2}} {_LONG_MONTH} {_YEAR}", "d MMMM yyyy"
    )


def parse_birth_date(text: Column | str) -> Column:
    """Parse a date like ``Jul 9, 1956``, treating any run of whitespace as one space."""
    normalized = collapse_space(trim_space(text))
    return _parse_date_strict(
        normalized, f"{_SHORT_MONTH} [0-9]{{1,2}}, {_YEAR}", "MMM d, yyyy"
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a full ISO date like ``1956-07-09``. A cast would also accept a bare year as January 1."""
    return _parse_date_strict(
        trim_space(text), f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", "yyyy-MM-dd"
    )


def parse_stored_birth_date(text: Column | str) -> Column:
    """Parse a birth date stored in either the page's format or ISO format (``1956-07-09``)."""
    return coalesce(parse_iso_date(text), parse_birth_date(text))


def floor_to_interval(timestamp: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned interval of length ``minutes``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(minutes * MICROS_PER_MINUTE)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def _parse_date_strict(text: Column | str, pattern: str, date_format: str) -> Column:
    return when(rlike(text, lit(rf"\A{pattern}\z")), try_to_date(text, date_format))
