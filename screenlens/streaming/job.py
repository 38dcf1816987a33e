"""Shared infrastructure for streaming jobs: a file source with an explicit schema, checkpointing and result access."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from screenlens.operators.partitions import rebalance_scan
from screenlens.session import changed_settings, limit_arrow_batch_size
from screenlens.sources.stored_tables import KeyedTable
from screenlens.sources.tables import SCHEMAS, read_table
from screenlens.sources.workspace import is_folder

# A batch reads whole files up to this many bytes per core, so a failure costs at most a few minutes of reprocessing.
BATCH_BYTES_PER_CORE = 256 << 20

# For state that grows with the data: RocksDB keeps it on executor disks, and each batch checkpoints only its changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class RunningStream:
    """Wraps the chained ``queries`` of one run so that they can be controlled like a single ``StreamingQuery``."""

    queries: list[StreamingQuery] = field(default_factory=list)
    at_end: Callable[[], None] = lambda: None

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Wait until every query has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Committed batches are preserved."""
        for query in self.queries:
            query.stop()
        self.at_end()


class StreamJob(ABC):
    """A streaming job that keeps its checkpoints and tables in one folder. A new instance on that folder resumes it."""

    # The source table and the columns to read. The first column uniquely identifies a row.
    table: ClassVar[str]
    columns: ClassVar[list[str]]

    # SQL predicate that filters the input rows.
    wanted: ClassVar[str] = "true"

    # Overrides the session's shuffle partitions for jobs with small state, as each partition writes files every batch.
    n_state_partitions: ClassVar[int | None] = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def later_writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield ``(name, writer)`` for each downstream query. Each one reads the output of the previous query."""
        yield from ()

    def start(
        self,
        source_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        file_names: str = "*",
    ) -> RunningStream:
        """Process the new files in ``source_dir`` and stop, or keep polling at an interval, e.g. ``every='5 minutes'``.

        ``file_names`` is a glob. Files are never skipped because of their age. Without ``every``, chained queries run
        sequentially, so only the last is still running when this method returns.
        """
        stream_df = read_parquet_stream(
            self.spark, source_dir, SCHEMAS[self.table], files_per_batch, file_names
        )
        writers = {
            "progress": self.writer(stream_df.filter(self.wanted).select(*self.columns))
        }
        writers |= {
            f"progress_of_{name}": writer for name, writer in self.later_writers()
        }
        small_state_settings = self.n_state_partitions and {
            "spark.sql.shuffle.partitions": str(self.n_state_partitions)
        }
        running_stream = RunningStream()
        try:
            for checkpoint_name, writer in writers.items():
                if not every:
                    running_stream.awaitTermination()
                triggered_writer = (
                    writer.trigger(processingTime=every)
                    if every
                    else writer.trigger(availableNow=True)
                )
                # A query copies the session config at startup, and these settings have no per-query option.
                with changed_settings(
                    self.spark, small_state_settings or _LARGE_STATE_SETTINGS
                ), limit_arrow_batch_size(self.spark):
                    running_stream.queries.append(
                        triggered_writer.start(
                            checkpointLocation=f"{self.folder}/{checkpoint_name}"
                        )
                    )
        except BaseException:
            running_stream.stop()
            raise
        return running_stream

    def backfill(self, data_dir: str) -> DataFrame:
        """Process any new data in the source table and return the result. Rerun it when the table grows.

        A table stored as a folder is streamed in place, reading each file once. The job processes one file, stops,
        then resumes from its checkpoint for the rest, so it fails fast if checkpoint recovery does not work.
        """
        source_path = f"{data_dir}/{self.table}.parquet"
        if not is_folder(self.spark, source_path):
            source_path = self._deliver_new_rows(
                read_table(self.spark, data_dir, self.table)
            )
        if files := self._files_in(source_path).inputFiles():
            first_file_name = unquote(min(files).rpartition("/")[2])
            self.start(
                source_path, file_names=re.sub(r"[^\w.-]", "?", first_file_name)
            ).awaitTermination()
        self.start(source_path).awaitTermination()
        return self.result()

    def _deliver_new_rows(self, df: DataFrame) -> str:
        """Append the filtered rows that are not yet staged to the ``inbox`` folder, and return its path.

        The rows are spread over several files because a single file would be processed as a single batch.
        """
        staging_dir = f"{self.folder}/inbox"
        new_rows = rebalance_scan(df.filter(self.wanted).select(*self.columns))
        if is_folder(self.spark, staging_dir):
            new_rows = new_rows.join(
                self._files_in(staging_dir), self.columns[0], "left_anti"
            )
        new_rows.write.mode("append").parquet(staging_dir)
        return staging_dir

    def _files_in(self, folder: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.table]).parquet(
            folder, recursiveFileLookup=True
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_glob: str = "*",
) -> DataFrame:
    """Read the Parquet files under ``folder`` as a stream with a bounded batch size."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": max_batch_bytes}
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=file_glob,
        maxFileAge="36500d",
        **rate_limit,
    )
    return reader.schema(schema).parquet(folder)


def build_upsert_writer(
    table: KeyedTable, aggregated_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table`` on each batch."""

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no < table.next_version():
            # This replayed batch is already in the table, but must still be evaluated to update the state store.
            batch_df.write.mode("append").format("noop").save()
        table.write(batch_df, batch_no)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
