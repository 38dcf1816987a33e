"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

All rules are row-level built-in expressions, so there is no shuffle and no Python runs on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    contains,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from screenlens.llm.corpus import select_texts
from screenlens.operators.partitions import rebalance_without_shuffle

# In Java regexes, whitespace means the space and the control characters from tab to carriage return.
_WORD = r"\S+"
_SYMBOLS = "#*$%&|<>"

# Menu and breadcrumb separators, in addition to the pipe character.
_SEPARATORS = ">»›•·/"

# Sentence terminators in Latin, Chinese, Arabic and Devanagari scripts, and the characters that may follow them.
_SENTENCE_MARKS = ".!?…。！？؟।"
_CLOSING_CHARS = "\"'”’»)] \t\v\f\r"

# A trigram key packs the hash into the high bits and the position into the low bits.
_POSITION_BITS = 31

# Phrases typical of legal notices and website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our",
    "sign up for our",
    "share this",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Line-level and document-level filter thresholds."""

    max_separators_per_byte: float = 0.03
    max_symbols_per_byte: float = 0.08
    max_notice_bytes: int = 160
    max_fragment_bytes: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Apply line-level and then document-level quality rules to ``text``. Returns one row per input row.

    A removed line is attributed to the first rule it violates:

    - ``navigation``: it has multiple menu separators, at a high density for its length;
    - ``boilerplate``: it is short and contains a boilerplate phrase;
    - ``punctuation``: it has a high density of symbols and repeated punctuation, contains no sentence terminator, or is
      a short fragment that does not end with one.

    ``clean_text`` is the remaining text, ``n_<rule>_lines`` counts the lines removed by each rule, and ``lost_share``
    is the fraction of line characters removed. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram) are computed on
    the original text. ``base_failed`` flags documents that are too short or too repetitive. A document is ``kept`` if
    it passes that check and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty: its counts are 0 and it is not kept. Blank lines are dropped and not counted. Long
    texts are processed in full, at the cost of sorting their trigrams. Duplicate rows and null ids get no special
    handling, empty input gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenized = _with_columns_evaluated_once(
        rebalance_without_shuffle(select_texts(docs), "doc_id"),
        words=regexp_extract_all("text", lit(_WORD), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)),
    )
    violations = transform("lines", lambda line: _find_violated_rule(line, rules))
    flagged = _with_columns_evaluated_once(
        _with_repeat_count(tokenized), faults=violations
    )
    cleaned = _with_columns_evaluated_once(
        flagged, prose=F.filter("lines", lambda _, i: col("faults")[i].isNull())
    )
    n_words = size("words").cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    removed_fraction = coalesce(
        1 - try_divide(_count_chars("prose"), _count_chars("lines")), lit(0.0)
    )
    return cleaned.select(
        "doc_id",
        n_words.alias("n_words"),
        _count_chars("words").alias("word_chars"),
        regexp_count("text", lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        *(
            _count_rule_violations(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        ),
        removed_fraction.alias("lost_share"),
        array_join("prose", "\n").alias("clean_text"),
    )


def _find_violated_rule(line: Column, rules: LineRules) -> Column:
    """Return the first rule that a line violates, or null. Cheap checks run first and short-circuit for most lines."""
    n_bytes = octet_length(line)

    def exceeds_density(characters: str, pattern: str, max_per_byte: float) -> Column:
        return line.rlike(f"[{characters}]") & (
            regexp_count(line, lit(pattern)) > 1 + max_per_byte * n_bytes
        )

    is_navigation = exceeds_density(
        f"|{_SEPARATORS}", rf"\|| [{_SEPARATORS}] ", rules.max_separators_per_byte
    )
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (n_bytes <= rules.max_notice_bytes) & lower(line).rlike(
        boilerplate_pattern
    )

    is_noisy = exceeds_density(
        f"{_SYMBOLS}!?", rf"[{_SYMBOLS}]|!!|\?\?", rules.max_symbols_per_byte
    )
    is_unterminated = ~contains(
        lit(_SENTENCE_MARKS), right(rtrim(line, lit(_CLOSING_CHARS)), lit(1))
    )
    is_fragment = is_unterminated & (
        (n_bytes <= rules.max_fragment_bytes) | ~line.rlike(f"[{_SENTENCE_MARKS}]")
    )
    return (
        when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | is_fragment, "punctuation")
    )


def _with_repeat_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Candidates are found by hash first, as integers are much cheaper to sort than strings."""
    trigram_words = "words[place], words[place + 1], words[place + 2]"
    position_mask = (1 << _POSITION_BITS) - 1
    key = f"xxhash64({trigram_words}) & {~position_mask}L | place"
    keys = f"transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, place) -> {key})"
    with_sorted_keys = _with_columns_evaluated_once(df, keys=expr(keys)).withColumn(
        "keys", sort_array("keys")
    )

    duplicate_indices = f"array_compact(transform(keys, (key, i) -> if((key ^ get(keys, i + 1)) >>> {_POSITION_BITS} = 0, i, NULL)))"
    position_pair = (
        f"array(int(keys[i] & {position_mask}), int(keys[i + 1] & {position_mask}))"
    )
    positions = (
        f"array_distinct(flatten(transform({duplicate_indices}, i -> {position_pair})))"
    )
    trigram = f"struct(concat_ws(' ', {trigram_words}) AS three, place AS place)"
    with_candidates = _with_columns_evaluated_once(
        with_sorted_keys,
        windows=expr(f"sort_array(transform({positions}, place -> {trigram}))"),
    )

    repeated_trigrams = "filter(windows, (one, i) -> one.three IN (get(windows, i - 1).three, get(windows, i + 1).three))"
    covered_positions = f"array_distinct(flatten(transform({repeated_trigrams}, one -> array(one.place, one.place + 1, one.place + 2))))"
    return _with_columns_evaluated_once(
        with_candidates, n_repeat_words=expr(f"bigint(size({covered_positions}))")
    )


def _count_chars(array_column: str) -> Column:
    return length(concat_ws("", array_column)).cast("long")


def _count_rule_violations(rule: str) -> Column:
    return (
        (size("faults") - size(array_remove("faults", rule)))
        .cast("long")
        .alias(f"n_{rule}_lines")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so the optimizer cannot inline them into lambda bodies."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
