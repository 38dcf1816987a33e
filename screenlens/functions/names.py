"""Convert display names to profile URL slugs."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    element_at,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    translate,
    when,
)

from screenlens.functions.text import NON_SPACE, remove_literal

# ASCII transliterations of Latin letters that have no Unicode decomposition.
LETTER_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "þ": "th",
}

# Every character that decomposes into an ASCII letter lies between the Latin-1 and Letterlike Symbols blocks.
_ACCENTED_RANGE = range(0xC0, 0x2150)


def slugify(name: Column | str) -> Column:
    """Lowercase a name, drop apostrophes and any middle words, and join the remaining words with ``_``."""
    normalized = remove_literal(lower(name), "'")
    words = regexp_extract_all(normalized, lit(f"{NON_SPACE}+"), 0)
    first_and_last = concat_ws("_", element_at(words, 1), element_at(words, -1))
    return when(size(words) >= 3, first_and_last).otherwise(
        translate(normalized, " ", "_")
    )


def fold_accents(text: Column | str) -> Column:
    """Transliterate accented Latin letters to ASCII, preserving case, punctuation and other scripts."""
    char_map = {
        letter: ascii_text
        for letter, ascii_text in _build_transliteration_map().items()
        if len(ascii_text) == 1
    }
    folded = translate(text, "".join(char_map), "".join(char_map.values()))
    for letter, ascii_text in _build_transliteration_map().items():
        if letter not in char_map:
            folded = replace(folded, lit(letter), lit(ascii_text))
    return folded


@cache
def _build_transliteration_map() -> dict[str, str]:
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _ACCENTED_RANGE)
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    } | LETTER_TRANSLITERATIONS
