"""Operators that depend on row order. Order is always defined by columns, never by physical layout."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
)

from screenlens.sources.workspace import checkpoint


def sort_by_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort globally using range partitioning. Strings sort by code point."""
    return df.orderBy(*keys)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_index",
    start: int = 0,
) -> DataFrame:
    """Add a consecutive row number as the first column. The sort order must have no ties.

    Rows are range-partitioned, sorted and counted per partition; only one count per partition is collected.
    The sorted rows are checkpointed first, because range bounds are sampled and could differ on recomputation.
    """
    sorted_df = checkpoint(
        sort_by_keys(df, order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = start - min_id
        start += n_rows
    row_number_expr = (
        f"_place + from_json('{json.dumps(offsets)}', 'array<bigint>')[_part]"
    )
    return sorted_df.selectExpr(
        f"{row_number_expr} AS `{output_col}`", "* EXCEPT (_part, _place)"
    )


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their 0-based position as ``pos``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    sorted_array = sort_array(
        collect_list(struct(struct(*order_by), struct("*").alias("row")))
    )
    return top_rows.select(posexplode(sorted_array)).select("pos", "col.row.*")


def sample_rows(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows, or all if there are fewer. The result is deterministic across clusters.

    Selects the rows with the lowest hash of the seed and their id, so a smaller sample with the same seed is
    a subset of a larger one.
    """
    sample_hash = md5(concat_ws(":", lit(str(seed)), col(id_col).cast("string")))
    return df.orderBy(sample_hash, id_col).limit(n)


def union_ordered(
    dfs: Sequence[DataFrame], order_by: Sequence[str], output_col: str = "row_index"
) -> DataFrame:
    """Union the DataFrames in sequence, each sorted by ``order_by``, and add a global 0-based row number."""
    tagged = [df.withColumn("_input", lit(i)) for i, df in enumerate(dfs)]
    return number_rows(
        reduce(DataFrame.unionByName, tagged), ["_input", *order_by], output_col
    ).drop("_input")


def split_evenly(df: DataFrame, order_by: Sequence[str], n_shards: int) -> DataFrame:
    """Split the ordered rows into contiguous shards whose sizes differ by at most one.

    Adds the 1-based ``shard`` and ``pos``, the 0-based position within the shard.
    """
    numbered = number_rows(df, order_by, "_row")
    total = max(numbered.count(), 1)
    return numbered.selectExpr(
        "* EXCEPT (_row)",
        f"int(_row * {n_shards} DIV {total}) + 1 AS shard",
        f"_row - ((_row * {n_shards} DIV {total}) * {total} + {n_shards - 1}) DIV {n_shards} AS pos",
    )
