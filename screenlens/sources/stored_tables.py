"""Versioned Parquet tables with atomic commits.

Each version is a subfolder that becomes visible only once its commit marker is written. An interrupted write
therefore leaves the previous version readable, and retrying a committed version is a no-op. Each table supports
a single writer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenlens.operators.groups import keep_last
from screenlens.operators.merge import merge_rows
from screenlens.sources.workspace import (
    checkpoint,
    finished_subfolders,
    make_folder,
    mark_finished,
    publish,
)

_VERSION = "table_version"
_SNAPSHOT = "-snapshot"


class AppendOnlyTable:
    """A table that appends each batch exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        steps = self._live_steps()
        return int(steps[-1].removesuffix(_SNAPSHOT)) + 1 if steps else 0

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as ``version`` unless it is already committed, and return that version's stored rows."""
        if version >= self.next_version():
            self._commit(
                df.selectExpr(*self._schema.names, f"{version}L AS {_VERSION}"),
                _format_version(version),
            )
        steps = [
            step for step in self._live_steps() if step >= _format_version(version)
        ]
        return self._scan(steps[:1]).filter(f"{_VERSION} = {version}").drop(_VERSION)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        steps = self._live_steps()
        return (
            self._current(self._scan(steps)) if len(steps) > 1 else self._scan(steps)
        ).drop(_VERSION)

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(self, df: DataFrame, step: str) -> None:
        df.write.mode("overwrite").parquet(f"{self._folder}/{step}")
        mark_finished(self._spark, f"{self._folder}/{step}")

    def _live_steps(self) -> list[str]:
        steps = finished_subfolders(self._spark, self._folder)
        last_snapshot = max(
            (step for step in steps if step.endswith(_SNAPSHOT)), default=""
        )
        return [step for step in steps if step >= last_snapshot]

    def _scan(self, steps: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add(_VERSION, "long")
        folders = [f"{self._folder}/{step}" for step in steps]
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if steps
            else self._spark.createDataFrame([], schema)
        )


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, where every write is an upsert.

    A commit stores only the rows written, at most one per key, so its cost is independent of table size. Reads
    keep each key's row with the highest ``precedence`` (SQL expressions), breaking ties by latest version.
    After ``max_steps`` commits, the next one compacts the table into a full snapshot to keep reads fast;
    folders older than the latest snapshot are never read again and can safely expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_steps: int = 32,
    ):
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._precedence = [*precedence, _VERSION]
        self._max_steps = max_steps

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert new and changed rows, and return the full table with a ``merge_action`` column."""
        merged_df = checkpoint(merge_rows(self.read(), updates_df, self._keys))
        self.write(
            merged_df.filter("merge_action IN ('inserted', 'updated')"),
            self.next_version(),
        )
        return merged_df

    def read_versions(self) -> DataFrame:
        """Return the current rows plus superseded rows that are not yet compacted. Requires no shuffle."""
        return self._scan(self._live_steps()).drop(_VERSION)

    def read_by_group(
        self, group_cols: Sequence[str], heavy: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the current rows split into non-skewed and skewed groups. ``group_cols`` is a subset of the keys.

        The deduplication shuffle also co-locates each non-skewed group, so aggregating them needs no further shuffle.
        Skewed groups match ``heavy``, a SQL predicate on ``group_cols``, and stay distributed across tasks.
        """
        current_df = self.read()
        # Read both parts from the same commits, even if the writer commits another version concurrently.
        steps = sorted({file.split("/")[-2] for file in current_df.inputFiles()})
        non_skewed_df = (
            self._scan(steps).filter(f"NOT ({heavy})").repartition(*group_cols)
        )
        return self._current(non_skewed_df).drop(_VERSION), current_df.filter(heavy)

    def _commit(self, df: DataFrame, step: str) -> None:
        steps = self._live_steps()
        if len(steps) >= self._max_steps:
            df = self._current(self._scan(steps).unionByName(df))
            step = step + _SNAPSHOT
        super()._commit(df, step)

    def _current(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._keys, self._precedence)


class Feed:
    """A file-based queue between two streams. Each batch is published atomically and exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self.schema = StructType.fromDDL(schema)

    def open(self) -> str:
        """Create and return the source folder for the downstream stream."""
        make_folder(self._spark, f"{self._folder}/batches")
        return f"{self._folder}/batches"

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Publish a batch. A replay after a restart is computed to update stream state, but is not republished."""
        staging_dir = f"{self._folder}/unfinished"
        df.select(*self.schema.names).write.mode("overwrite").parquet(staging_dir)
        mark_finished(self._spark, staging_dir)
        publish(
            self._spark,
            staging_dir,
            f"{self._folder}/batches/{_format_version(batch_no)}",
        )


def load_and_upsert(
    folder: str, initial_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert into the keyed table in ``folder``, initializing it from ``initial_df`` if it does not exist."""
    table = KeyedTable(initial_df.sparkSession, folder, initial_df.schema, keys)
    table.write(initial_df, version=0)
    return table.merge(updates_df)


def _format_version(version: int) -> str:
    return f"{version:012d}"
