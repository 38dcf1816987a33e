"""Lexicon lookups for SQL expressions, so that texts can be scored map-side.

Spark map lookups are linear scans, which is far too slow to run for every token of every text. Each lookup column
is therefore an array of small maps, bucketed by token hash.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, from_json, lit, substring_index

from screenlens.operators.joins import skew_safe_join

# Lexicons up to this size are inlined in the query plan. Published lexicons have a few thousand entries.
MAX_INLINE_ENTRIES = 50_000

# Lookup column names and their value types.
LOOKUPS = {"_valences": "double", "_modifiers": "string"}

_N_BUCKETS = 1024


def lookup_valence(word: str) -> str:
    """Build SQL for a lowercase token's valence; null unless its kind is ``word``."""
    return _bucket_lookup_sql("_valences", word)


def lookup_modifier(word: str) -> str:
    """Build SQL for a lowercase token's kind; null if it is a ``word`` or not in the lexicon."""
    return _bucket_lookup_sql("_modifiers", word)


class Lexicon:
    """A lookup table of ``token``, ``kind`` (word, booster, dampener or negator) and, for words, ``valence``."""

    def __init__(self, table: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES):
        self._entries = table.selectExpr(
            "token",
            "if(kind = 'word', double(ifnull(valence, 0)), NULL) AS _valences",
            "nullif(kind, 'word') AS _modifiers",
            f"hash(token) & {_N_BUCKETS - 1} AS _bucket",
        )
        entries = self._entries.limit(max_inline_entries + 1).collect()
        can_inline = len(entries) <= max_inline_entries
        self._inline = (
            {
                lookup_col: _to_bucketed_json(entries, lookup_col)
                for lookup_col in LOOKUPS
            }
            if can_inline
            else None
        )

    @cached_property
    def max_words(self) -> int:
        """The number of words in the longest entry."""
        return self._entries.selectExpr(
            "ifnull(max(size(split(token, ' '))), 1)"
        ).first()[0]

    def evaluate(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        lookup_keys: str,
        expressions: Sequence[str],
    ) -> DataFrame:
        """Add SQL expressions that use the lexicon. ``lookup_keys`` is a SQL array of every token they look up.

        The lookups are normally inlined as literals, avoiding a shuffle. A lexicon too large to inline is joined to
        the tokens instead, and each row, keyed by ``id_cols``, gets the entries that start with one of its tokens.
        """
        with_lookups = (
            self._inlined(df)
            if self._inline
            else self._joined(df, id_cols, lookup_keys)
        )
        return with_lookups.selectExpr(f"* EXCEPT ({', '.join(LOOKUPS)})", *expressions)

    def _inlined(self, df: DataFrame) -> DataFrame:
        literals = {
            lookup_col: from_json(
                lit(self._inline[lookup_col]), f"array<map<string, {value_type}>>"
            )
            for lookup_col, value_type in LOOKUPS.items()
        }
        return df.withColumns(literals)

    def _joined(
        self, df: DataFrame, id_cols: Sequence[str], lookup_keys: str
    ) -> DataFrame:
        tokens = df.selectExpr(
            *id_cols, f"explode(array_distinct({lookup_keys})) AS first_word"
        )
        entries = self._entries.withColumn(
            "first_word", substring_index("token", " ", 1)
        )
        lookup_aggs = [
            expr(
                f"array(map_from_entries(collect_list(struct(token, {lookup_col})))) AS {lookup_col}"
            )
            for lookup_col in LOOKUPS
        ]
        lookups = (
            skew_safe_join(tokens, entries, ["first_word"])
            .groupBy(*id_cols)
            .agg(*lookup_aggs)
        )
        return df.join(lookups, list(id_cols), "left")


def _bucket_lookup_sql(lookup_col: str, word: str) -> str:
    return f"{lookup_col}[hash({word}) & (size({lookup_col}) - 1)][{word}]"


def _to_bucketed_json(entries: list[Row], lookup_col: str) -> str:
    buckets = defaultdict(dict)
    for entry in entries:
        if entry[lookup_col] is not None:
            buckets[entry["_bucket"]][entry["token"]] = entry[lookup_col]
    return json.dumps(
        [buckets.get(bucket) for bucket in range(_N_BUCKETS)], separators=(",", ":")
    )
