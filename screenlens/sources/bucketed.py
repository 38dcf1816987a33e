"""Bucketed tables that are shuffled once at write time, so a lookup only shuffles the requested keys."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from screenlens.sources.workspace import Scratch, qualified_path, read_json, write_json

# Each bucket is read by a single task.
BYTES_PER_BUCKET = 256 << 20

# Each layer's input row count is more than this multiple of the next layer's.
_LAYER_RATIO = 2

_BYTES_PER_ROW = 100

# Reduces rows to one per key. It must return the same result for raw and partially reduced input.
Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedTable:
    """A table whose ``rows`` are hash-bucketed by ``keys``, with one sorted file per bucket."""

    rows: DataFrame
    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def write(
        cls, df: DataFrame, keys: Sequence[str], folder: str, n_buckets: int
    ) -> None:
        """Write ``df`` as a bucketed table. The keys should not be skewed, or the buckets will be uneven."""
        spark = df.sparkSession
        location = qualified_path(spark, f"{folder}/buckets")
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(_table_name(location), "parquet", "overwrite", path=location)
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        write_json(
            spark,
            f"{folder}/layout.json",
            {"columns": columns, "keys": list(keys), "n_buckets": n_buckets},
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BucketedTable":
        """Open the table in ``folder``, registering it in the session catalog if needed. No metastore is required."""
        layout = read_json(spark, f"{folder}/layout.json")
        location = qualified_path(spark, f"{folder}/buckets")
        keys = ", ".join(f"`{key}`" for key in layout["keys"])
        escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_table_name(location)} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout["n_buckets"]} BUCKETS LOCATION '{escaped_path}'"""
        )
        return cls(
            spark.table(_table_name(location)), layout["keys"], layout["n_buckets"]
        )

    @classmethod
    @contextmanager
    def temporary(
        cls, df: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> Iterator["BucketedTable"]:
        """Yield ``df`` as a temporary bucketed table, removing its files and catalog entry on exit."""
        spark = df.sparkSession
        with Scratch(spark) as scratch:
            folder = scratch.new_folder()
            try:
                cls.write(df, keys, folder, n_buckets)
                yield cls.open(spark, folder)
            finally:
                spark.sql(
                    f"DROP TABLE IF EXISTS {_table_name(qualified_path(spark, f'{folder}/buckets'))}"
                )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_df``. Keys are deduplicated, then shuffled to their buckets."""
        distinct_keys = lookup_df.select(*self.keys).distinct()
        return self.rows.join(
            distinct_keys.repartition(self.n_buckets, *self.keys),
            list(self.keys),
            "left_semi",
        )


class Layer(NamedTuple):
    """One layer of a ``LayeredTable``: its folder, input row count (``n_taken``) and bucketed table."""

    folder: str
    n_taken: int
    table: BucketedTable


@dataclass(frozen=True)
class LayeredTable:
    """An LSM-style table of narrow rows that grows without full rewrites. A key may have a row in several layers."""

    layers: list[Layer]
    merge: Merge

    @classmethod
    def write(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        merge: Merge,
        folder: str,
        base_table: "LayeredTable | None" = None,
        n_buckets: int | None = None,
    ) -> None:
        """Write a table that combines ``df`` with ``base_table``, leaving the base table unchanged.

        Large base layers are referenced rather than copied, and small ones are compacted with the new rows. Both the
        layer count and the write amplification therefore grow logarithmically. By default, the new layer's bucket
        count is estimated from its size.
        """
        spark = df.sparkSession
        n_rows = df.count()
        layers = list(base_table.layers) if base_table else []
        while layers and layers[-1].n_taken <= _LAYER_RATIO * n_rows:
            smallest_layer = layers.pop()
            df = df.unionByName(smallest_layer.table.rows)
            n_rows = n_rows + smallest_layer.n_taken
        BucketedTable.write(
            merge(df),
            keys,
            folder,
            n_buckets or estimate_bucket_count(spark, n_rows * _BYTES_PER_ROW),
        )
        sizes = {
            posixpath.relpath(
                layer.folder, qualified_path(spark, folder)
            ): layer.n_taken
            for layer in layers
        }
        write_json(spark, f"{folder}/layers.json", sizes | {".": n_rows})

    @classmethod
    def open(cls, spark: SparkSession, folder: str, merge: Merge) -> "LayeredTable":
        """Open the table that ``write`` saved in ``folder``."""
        manifest = read_json(spark, f"{folder}/layers.json")
        sizes = {
            qualified_path(spark, f"{folder}/{rel_path}"): n_rows
            for rel_path, n_rows in manifest.items()
        }
        return cls(
            [
                Layer(path, n_rows, BucketedTable.open(spark, path))
                for path, n_rows in sizes.items()
            ],
            merge,
        )

    @property
    def rows(self) -> DataFrame:
        """All layers merged to one row per key."""
        return self._merged([layer.table.rows for layer in self.layers])

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return one row per matching key in ``lookup_df``. Only the lookup keys and matched rows are shuffled."""
        return self._merged([layer.table.rows_for(lookup_df) for layer in self.layers])

    def _merged(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        # Spark 4.1 treats a union of identically bucketed scans as bucketed, but concatenates their partitions.
        # Force a shuffle that the optimizer cannot remove, or rows with the same key would not be co-located.
        return self.merge(
            reduce(DataFrame.unionByName, layer_dfs).hint(
                "rebalance", *self.layers[0].table.keys
            )
        )


def estimate_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the bucket count for a table of up to ``n_bytes``, with at least one bucket per core."""
    n_buckets = max(n_bytes // BYTES_PER_BUCKET, spark.sparkContext.defaultParallelism)
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _table_name(location: str) -> str:
    return f"screenlens_buckets_{sha256(location.encode()).hexdigest()[:16]}"
