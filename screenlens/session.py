"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans, with more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 << 20


def build_session(
    app_name: str = "screenlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 2 MB for queries run or started in this block, unless the session already sets a size.

    By default Spark sends Python up to 64 MB per batch, and a worker keeps one batch in memory while reading the next.
    Pages are parsed one at a time, so larger batches bring no benefit.
    """
    return changed_settings(
        spark,
        {
            BATCH_BYTES_SETTING: spark.conf.get(
                BATCH_BYTES_SETTING, str(_SMALL_BATCH_BYTES)
            )
        },
    )
