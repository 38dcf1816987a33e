"""Column operators: renaming, missing value handling, non-null counts and exploding parallel arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    greatest,
    isnotnull,
    lit,
    posexplode,
)

from screenlens.functions.text import is_present


def rename_and_drop(
    df: DataFrame, renames: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Rename columns, then drop those in ``drop`` by their new names."""
    return df.withColumnsRenamed(dict(renames)).drop(*drop)


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace nulls in all string columns with ``''``."""
    return df.fillna("")


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or, for string columns, empty or exactly an NA token."""
    dtypes = dict(df.dtypes)
    is_complete = lit(True)
    for name in columns:
        is_complete &= (
            is_present(col(name)) if dtypes[name] == "string" else isnotnull(name)
        )
    return df.filter(is_complete)


def count_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null values in a single pass, returning one ``column_name``, ``n`` row per column."""
    counts = df.selectExpr(*(f"count(`{name}`) AS `{name}`" for name in columns))
    return counts.unpivot([], None, "column_name", "n")


def zip_by_position(df: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Explode parallel array columns into one row per position, ``pos``, truncating to the shortest array.

    Each array column is replaced by its element, and ``aligned`` indicates whether the arrays had equal lengths.
    """
    sizes = array(*(greatest(array_size(name), lit(0)) for name in array_columns))
    other_columns = [name for name in df.columns if name not in array_columns]
    items = posexplode(F.slice(arrays_zip(*array_columns), 1, array_min(sizes))).alias(
        "pos", "_item"
    )
    flagged = df.withColumn("aligned", array_min(sizes) == array_max(sizes))
    return flagged.select(*other_columns, "aligned", items).select(
        *other_columns, "pos", "_item.*", "aligned"
    )
