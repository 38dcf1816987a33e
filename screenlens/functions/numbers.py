"""Parse numbers from page and catalog text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    rlike,
    split_part,
    substring,
    substring_index,
    translate,
    when,
)

from screenlens.functions.text import NON_SPACE, remove_literal

_EXPONENTS = {"K": "e3", "M": "e6", "B": "e9"}

# Amounts with more than 15 digits are treated as malformed.
_WHOLE_DOLLARS_TYPE = "decimal(15, 0)"


def is_percent(text: Column | str) -> Column:
    """Check whether the text is one to three digits followed by a percent sign, with a value of at most 100."""
    return rlike(text, lit(r"\A(100|0?[0-9]{1,2})%\z"))


def parse_percent(text: Column | str) -> Column:
    """Parse ``90%`` as 90. Values above 100 are invalid and return null."""
    return when(is_percent(text), substring_index(text, "%", 1).cast("int"))


def parse_dollars(text: Column | str) -> Column:
    """Parse an amount like ``$5.2M`` or ``$4,210`` into whole dollars, rounded half-up."""
    is_amount = rlike(text, lit(r"\A\$[0-9][0-9,]*+(?<!,)(\.[0-9]++)?[KMB]?\z"))
    scientific = translate(text, "$,", "")
    for suffix, exponent in _EXPONENTS.items():
        scientific = replace(scientific, lit(suffix), lit(exponent))
    return when(is_amount, scientific.try_cast(_WHOLE_DOLLARS_TYPE).cast("bigint"))


def starts_with_year(text: Column | str) -> Column:
    """Check whether the text starts with four digits."""
    return rlike(text, lit(r"\A[0-9]{4}"))


def parse_year(text: Column | str) -> Column:
    """Parse the leading four-digit year: ``2015-2016`` returns 2015."""
    return when(starts_with_year(text), substring(text, 1, 4).cast("int"))


def parse_review_count(text: Column | str) -> Column:
    """The number that opens a counter: ``1,234 Reviews`` gives 1234."""
    return _parse_count(regexp_extract(text, f"{NON_SPACE}+", 0))


def parse_range_end(text: Column | str) -> Column:
    """The last rank on a listing page: ``1,201-1,250 of 9,000 names.`` gives 1250."""
    return _parse_count(split_part(substring_index(text, " ", 1), lit("-"), lit(2)))


def _parse_count(token: Column) -> Column:
    digits = remove_literal(token, ",")
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.cast("bigint"))
