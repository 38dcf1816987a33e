"""Look up ids one span (contiguous id range) at a time when they exceed the capacity of one Bloom filter.

If rows are stored roughly in id order, reading them span by span costs little more than a single scan, because
min/max statistics let each scan skip the row groups outside its span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from screenlens.sources.workspace import new_scratch_folder

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1

# The error in a span boundary is at most 1 / _QUANTILE_ACCURACY of a span's ids.
_QUANTILE_ACCURACY = 200


@dataclass(frozen=True)
class Spans:
    """Ranges covering all values of the 64-bit ``key``, with the ascending ``cuts`` as inclusive upper bounds."""

    key: str
    cuts: Sequence[int]

    @classmethod
    def holding(cls, ids_df: DataFrame, key: str, max_ids: int) -> "Spans":
        """Split ids by quantile into the fewest equal-count spans of at most about ``max_ids``, regardless of skew."""
        n_spans = -(-ids_df.select(count(key)).first()[0] // max_ids)
        if n_spans < 2:
            return cls(key, [])
        quantiles = [i / n_spans for i in range(1, n_spans)]
        bounds = ids_df.select(
            percentile_approx(key, quantiles, _QUANTILE_ACCURACY * n_spans)
        ).first()[0]
        return cls(key, sorted(set(bounds) - {_GREATEST_ID}))

    def conditions(self) -> list[Column]:
        """Return one range predicate per span, suitable for predicate pushdown. Every id matches exactly one."""
        bounds = [_LEAST_ID - 1, *self.cuts, _GREATEST_ID]
        return [
            col(self.key).between(lower + 1, upper) for lower, upper in pairwise(bounds)
        ]

    def readings_of(self, df: DataFrame) -> float:
        """Return an upper bound on the read amplification of per-span scans, or infinity if not a direct file scan."""
        try:
            metadata = df.metadataColumn("_metadata")
        except AnalysisException:
            return inf
        split_stats = df.groupBy(metadata.file_path, metadata.file_block_start).agg(
            F.min(self.key).alias("low"),
            F.max(self.key).alias("high"),
            count("*").alias("n_rows"),
        )
        bounds_sql = ", ".join(f"{bound}L" for bound in self.cuts)
        n_reads_expr = (
            f"1 + size(filter(array({bounds_sql}), cut -> low <= cut AND cut < high))"
        )
        return split_stats.selectExpr(
            f"ifnull(sum(n_rows * ({n_reads_expr})) / sum(n_rows), 1)"
        ).first()[0]


def in_turn(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames. Multiple inputs are materialized sequentially to avoid holding all broadcasts at once."""
    if len(dfs) == 1:
        return dfs[0]
    spark = dfs[0].sparkSession
    scratch_dir = new_scratch_folder(spark, "spans")
    for df in dfs:
        df.write.parquet(scratch_dir, mode="append")
    return spark.read.schema(dfs[0].schema).parquet(scratch_dir)
