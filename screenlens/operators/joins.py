"""Joins that stay balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key to a DataFrame that may have hot keys. The join is null-safe.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and the
    next operator does not rely on the join's partitioning. A plain join with an aggregate on the same key meets
    neither condition. The null-safe comparison partitions by derived expressions, so it meets both.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with equal keys and non-empty strings within Levenshtein distance ``max_edits``; add ``edit_count``.

    If the right string is split into ``max_edits + 1`` segments, at least one appears unedited in the left string near
    the same position. Joining on segments finds every match without comparing all pairs of strings within a key.
    """
    n_segments = max_edits + 1
    explode_segments = f"explode(sequence(0, {max_edits})) AS _piece"
    start = f"_length * _piece DIV {n_segments}"
    width = f"(_length * (_piece + 1) DIV {n_segments} - {start})"
    segments = (
        right.filter(f"{right_col} != ''")
        .selectExpr("*", f"length({right_col}) AS _length", explode_segments)
        .selectExpr("*", f"substr({right_col}, {start} + 1, {width}) AS _text")
    )
    length = f"length({left_col})"
    substrings = f"transform(sequence(-_piece, _piece), shift -> substr({left_col}, {start} + shift + 1, {width}))"
    probes = (
        left.filter(f"{left_col} != ''")
        .selectExpr(
            "*",
            f"explode(sequence(greatest({length} - {max_edits}, 1), {length} + {max_edits})) AS _length",
        )
        .selectExpr("*", explode_segments)
        .selectExpr("*", f"explode(array_distinct({substrings})) AS _text")
    )
    signature_cols = ["_length", "_piece", "_text"]
    return (
        probes.join(segments, [*keys, *signature_cols])
        .drop(*signature_cols)
        .withColumn("edit_count", levenshtein(left_col, right_col, max_edits))
        .filter("edit_count >= 0")
        .distinct()
    )
