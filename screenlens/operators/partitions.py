"""Helpers that increase parallelism for stages that are CPU-bound rather than I/O-bound."""

from functools import reduce

from pyspark.sql import DataFrame

_MAX_READS_PER_SPLIT = 8
_MIN_BYTES_PER_READ = 512 << 10


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer input splits than cores.

    Text compresses so well that a few splits can take minutes to parse or score. A large input already has
    enough splits and is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


def rebalance_without_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Like ``rebalance_scan``, but without a shuffle: several tasks read each split, each keeping one hash bucket.

    Spark creates fewer splits than cores only for inputs of a few megabytes per core, so rereading them is cheap.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    n_reads = min(
        n_cores, _MAX_READS_PER_SPLIT, estimate_size_bytes(df) // _MIN_BYTES_PER_READ
    )
    if n_reads < 2:
        return df
    bucket_dfs = [
        df.filter(f"pmod(hash(`{key}`), {n_reads}) = {bucket}")
        for bucket in range(n_reads)
    ]
    return reduce(DataFrame.union, bucket_dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
