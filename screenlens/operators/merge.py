"""Upsert source rows into a target table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

_MERGE_ACTION_SQL = """
    CASE WHEN _stored IS NULL THEN 'inserted'
         WHEN _incoming IS NULL THEN 'kept'
         WHEN _stored <=> _incoming THEN 'unchanged'
         ELSE 'updated' END
"""


def merge_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key, returning one row per key with the target's columns. A source row overwrites all values.

    Adds ``merge_action``: ``inserted``, ``kept``, ``unchanged`` or ``updated``, based on a null-safe comparison.
    Keys must be unique and non-null on both sides.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    stored = target_df.select(*keys, struct(*value_cols).alias("_stored"))
    incoming = source_df.select(*keys, struct(*value_cols).alias("_incoming"))
    exprs = [
        name if name in keys else f"coalesce(_incoming, _stored).{name} AS {name}"
        for name in target_df.columns
    ]
    return stored.join(incoming, list(keys), "full").selectExpr(
        *exprs, f"{_MERGE_ACTION_SQL} AS merge_action"
    )
