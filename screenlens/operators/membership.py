"""A size-bounded Bloom filter that prefilters wide rows at the scan instead of shuffling them for a join.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", WEA 2007). The filter is a table of its non-zero words, built with an aggregate and probed with a broadcast
join. It has at most one row per key, and never more than ``max_words`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_FILTER_WORDS = 1 << 22

# The false positive rate stays below 1% with up to this many keys per word.
KEYS_PER_WORD = 4

_BITS_PER_KEY = 5


def possibly_in(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return rows whose key is in ``wanted`` (null-safe), plus any false positives. None is duplicated or shuffled."""
    bloom_filter, join_condition = _build_bloom_filter(rows, wanted, keys, max_words)
    return rows.join(bloom_filter, join_condition).drop(*bloom_filter.columns)


def surely_not_in(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that the Bloom filter rejects: the exact complement of ``possibly_in``."""
    return rows.join(*_build_bloom_filter(rows, wanted, keys, max_words), "left_anti")


def _build_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], max_words: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast table of filter words and the join condition that probes it."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"shiftrightunsigned({hash_expr}, {6 * _BITS_PER_KEY}) % {max_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    # Cast to the probe side's key types, because equal values of different types hash differently.
    cast_keys = wanted.selectExpr(
        *(f"CAST(`{key}` AS {dict(rows.dtypes)[key]}) AS `{key}`" for key in keys)
    )
    words = cast_keys.groupBy(expr(f"{word_index} AS _filter_word")).agg(
        expr(f"bit_or({mask}) AS _filter_bits")
    )
    return broadcast(words), expr(
        f"_filter_word = {word_index} AND (({mask}) & ~_filter_bits) = 0"
    )
