"""Text cleaning functions for whitespace, missing values, delimited lists and review vote footers."""

import json
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    from_json,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

# Unicode whitespace, as regex patterns and as literal characters.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
SPACE_CHARACTERS = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# Missing-value placeholders written by spreadsheets and DataFrame libraries.
NA_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LIST_SEPARATOR = ", "

# The footer that the review site appends to each review. Default cleaning matches only counts without thousands
# separators, so a footer with counts like 1,200 stays in the text; the second pattern matches those too.
_FOOTER_WORDS = (
    r" found this helpful[^\n] Was this review helpful\? Sign in to vote[^\n] Permalink"
)
VOTE_FOOTER = r"[0-9](?<![0-9]{2})[0-9]*+ out of [0-9]++" + _FOOTER_WORDS
VOTE_FOOTER_WITH_COMMAS = (
    r"[0-9](?<![0-9]{2})[0-9,]*+ out of [0-9][0-9,]*+" + _FOOTER_WORDS
)


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; the built-in ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(SPACE_CHARACTERS))


def collapse_space(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. Single ASCII spaces are skipped, which is much faster."""
    return regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<! ))", " ")


def remove_literal(text: Column | str, literal: str) -> Column:
    """Remove every occurrence of ``literal``."""
    return replace(text, lit(literal))


def clean_field_text(text: Column | str, label: str | None = None) -> Column:
    """Trim, remove newlines, remove an optional label such as ``'Birthday: '`` and trim again."""
    single_line = remove_literal(trim_space(text), "\n")
    return trim_space(remove_literal(single_line, label)) if label else single_line


def flatten_newlines(text: Column | str) -> Column:
    """Replace each newline with one space."""
    return replace(text, lit("\n"), lit(" "))


def first_item(joined: Column | str) -> Column:
    """Return the first item of a list delimited by ``', '``, or the whole string if it has no separator."""
    return substring_index(joined, LIST_SEPARATOR, 1)


def is_present(text: Column, na_tokens: Sequence[str] = NA_TOKENS) -> Column:
    """Return false or null if the text is null, empty or exactly an NA token, and true otherwise."""
    return ~array_contains(
        from_json(lit(json.dumps(["", *na_tokens])), "array<string>"), text
    )


def missing_as_null(text: Column, na_tokens: Sequence[str] = NA_TOKENS) -> Column:
    """Replace empty strings and exact NA tokens with null."""
    return when(is_present(text, na_tokens), text)


def strip_vote_footer(text: Column | str, pattern: str = VOTE_FOOTER) -> Column:
    """Replace each vote footer with one space, so that 'helpful' does not affect the review's sentiment."""
    return regexp_replace(text, pattern, " ")


def expand_negations(text: Column | str) -> Column:
    """Rewrite "didn't" as "did not". The stem is not corrected, so "can't" becomes "ca not"."""
    return replace(text, lit("n't"), lit(" not"))
