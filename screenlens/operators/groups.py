"""Skew-resistant per-group operators. Even a group with a third of all rows is distributed across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from screenlens.functions.text import LIST_SEPARATOR, first_item
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.workspace import checkpoint

# A block is a range of 2 ** BLOCK_BITS consecutive order values, so it contains at most that many rows.
BLOCK_BITS = 18

# A key with this many rows is hot and worth splitting across tasks. About HOT_KEY_SAMPLES of its rows are sampled.
HOT_KEY_MIN_ROWS = 100_000
HOT_KEY_SAMPLES = 64

# Number of salt buckets per group in the first pass of a top-n.
TOP_N_SALT_BUCKETS = 256

# Number of log-scale blocks per doubling of the value when computing a median.
MEDIAN_BLOCKS_PER_DOUBLING = 256


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key (null-safe), keeping the first row. ``order_by`` takes column names or SQL expressions.

    Implemented as an aggregate, so each task shuffles only one row per key. ``count_as`` names an extra column
    for each key's row count before deduplication.
    """
    return _deduplicate_by_key(df, keys, order_by, count_as, min_by)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Like ``keep_first``, but keep the last row."""
    return _deduplicate_by_key(df, keys, order_by, count_as, max_by)


def first_item_by_group(
    df: DataFrame, keys: Sequence[str], order_col: str, first_cols: Mapping[str, str]
) -> DataFrame:
    """Return each group's first-row values, truncated at the first ``', '``. ``first_cols`` maps output to input."""
    agg_exprs = [
        first_item(min_by(source, order_col)).alias(name)
        for name, source in first_cols.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based rank.

    Rows are salted by input partition and each salt bucket is limited to ``n`` rows first, so the final ranking
    sees at most ``n`` rows per bucket regardless of group size.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(output_col, rank).filter(f"`{output_col}` <= {n}")

    salted = df.selectExpr(
        "*", f"pmod(spark_partition_id(), {TOP_N_SALT_BUCKETS}) AS _lane"
    )
    return take_top_n(
        take_top_n(salted, *keys, "_lane").drop("_lane", output_col), *keys
    )


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = HOT_KEY_MIN_ROWS,
    max_groups: int = 10_000,
) -> str:
    """Build a SQL predicate matching keys with at least ``min_rows`` rows, with few false positives.

    Scans the keys once and counts only a small sample. A key right at the threshold is missed about once in 250,000
    times, and larger ones far less often. The predicate lists at most ``max_groups`` hashes; with more hot keys than
    that it matches all rows. Use it only to choose between strategies that produce the same result.
    """
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(HOT_KEY_SAMPLES / min_rows, 1.0)
    counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.expr(hash_expr)).count()
    )
    hot_hashes = [
        f"{key}L"
        for key, _ in counts.filter(f"2 * count >= {fraction * min_rows}").take(
            max_groups + 1
        )
    ]
    if len(hot_hashes) > max_groups:
        return "true"
    return (
        f"{hash_expr} IN ({', '.join(sorted(hot_hashes))})" if hot_hashes else "false"
    )


def concat_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    concat_cols: Mapping[str, str],
    first_cols: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    separator: str = LIST_SEPARATOR,
    for_sorting: bool = False,
    once_per: str | None = None,
    heavy: str = "true",
) -> DataFrame:
    """Concatenate string columns into one row per group, ordered by a column that is unique within the group.

    ``concat_cols`` maps each output to its source column, ``first_cols`` names columns to take from the first row and
    ``sums`` maps outputs to SQL expressions to sum. ``order_col`` is returned as the group's minimum. With
    ``once_per``, each group is deduplicated on that expression, keeping the first row.

    Groups matching ``heavy``, a predicate such as ``build_hot_key_predicate`` returns, are deduplicated, sorted and
    concatenated per block across many tasks. Their final task only concatenates the partial results, the minimum work
    needed to produce one string. All other rows go straight to that task in a single shuffle. With ``for_sorting``
    that shuffle uses range partitioning, so sorting the result by its keys needs no extra shuffle.
    """
    sums = sums or {}

    def deduplicate(fragments: DataFrame, *group_cols: str) -> DataFrame:
        return (
            keep_first(fragments, [*group_cols, "_once"], [f"`{order_col}`"])
            if once_per
            else fragments
        )

    def concat_in_order(fragments: DataFrame, *group_cols: str) -> DataFrame:
        aggregated = fragments.groupBy(*group_cols).agg(
            sort_array(collect_list(struct(order_col, *concat_cols))).alias("_pieces"),
            *(
                F.expr(f"min_by(`{name}`, `{order_col}`) AS `{name}`")
                for name in (order_col, *first_cols)
            ),
            *(F.expr(f"sum(`{name}`) AS `{name}`") for name in sums),
        )
        concat_exprs = {
            name: array_join(f"_pieces.{name}", separator, "") for name in concat_cols
        }
        return aggregated.withColumns(concat_exprs).drop("_pieces")

    sources = {**concat_cols, **sums, "_once": once_per or "true"}
    inputs = df.selectExpr(
        *keys,
        order_col,
        *first_cols,
        *(f"{expr} AS `{name}`" for name, expr in sources.items()),
    )
    fragments = inputs.filter(f"NOT ({heavy})").withColumn("_block", lit(None))
    if heavy != "false":
        hot_df = deduplicate(inputs.filter(heavy), *keys).withColumn(
            "_block", F.expr(_order_block_expr(df, order_col))
        )
        fragments = fragments.unionByName(
            concat_in_order(hot_df, *keys, "_block"), allowMissingColumns=True
        )
    partitioned = (
        fragments.repartitionByRange(*keys)
        if for_sorting
        else fragments.repartition(*keys)
    )
    return concat_in_order(deduplicate(partitioned, *keys, "_block"), *keys)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    ``block_col`` must be non-decreasing in the sort order. Rows are summed within their block, so only a
    group's block totals are processed by a single task. The input is read twice.
    """
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, block_col)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys,
            block_col,
            zeroifnull(F.sum("_total").over(preceding_blocks)).alias("_offset"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = skew_safe_join(
        df.withColumn(output_col, F.sum(value_col).over(block_window)),
        offsets,
        [*keys, block_col],
    )
    return summed.withColumn(output_col, F.expr(f"`{output_col}` + _offset")).drop(
        "_offset"
    )


def median_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values. Groups with only nulls are omitted.

    The built-in ``median`` collects all of a group's distinct values in one task. This finds the middle ranks
    from a cumulative count instead.
    """
    block_expr = f"floor(signum(`{value_col}`) * log2(1 + abs(double(`{value_col}`))) * {MEDIAN_BLOCKS_PER_DOUBLING})"
    counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    counts = checkpoint(counts.selectExpr("*", f"{block_expr} AS _block"))
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = skew_safe_join(
        running_total(counts, keys, "_block", [value_col], "count", "_up_to"),
        group_sizes,
        keys,
    )
    middle_values = ranked.filter(
        "2 * _up_to >= _size AND 2 * (_up_to - count) <= _size"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(
        struct(*value_cols), F.expr(f"struct({', '.join(order_by)})")
    ).alias("_row")
    count_cols = [count_as] if count_as else []
    deduplicated = df.groupBy(*keys).agg(
        selected_row, *(count("*").alias(name) for name in count_cols)
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *count_cols
    )


def _order_block_expr(df: DataFrame, order_col: str) -> str:
    """Build SQL for an order-preserving block key. The column must be a number, a string or a struct ending in one."""

    def build_expr(path: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            *leading, last = data_type.fields
            parts = [f"{path}.{field.name}" for field in leading] + [
                build_expr(f"{path}.{last.name}", last.dataType)
            ]
            return f"struct({', '.join(parts)})"
        return (
            f"left({path}, 12)"
            if data_type.typeName() == "string"
            else f"shiftright({path}, {BLOCK_BITS})"
        )

    return build_expr(f"`{order_col}`", df.schema[order_col].dataType)
