"""Observed metrics of a streaming query, persisted as one JSON line per committed batch."""

import re
import threading
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from screenlens.sources.workspace import list_folder, publish, write_json

# Timeout for a run's final listener events. ``read`` recomputes any metrics that are still missing.
_WAIT_SECONDS = 30


class BatchMetrics(StreamingQueryListener):
    """Persists, by batch number, the named row counts that a query registers with ``counted``.

    Spark reports progress at most once per batch, and only after the commit, so a crash in between loses that batch's
    metrics. ``read`` detects missing metrics and recomputes them from the batch's input files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, progress: str, names: list[str]
    ):
        self._spark = spark
        self._folder = folder
        self._progress = progress
        self._names = names
        self._run_id = None
        self._ended = threading.Event()

    @property
    def query_name(self) -> str:
        """The name that identifies this listener's query within the session."""
        return self._progress

    def counted(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``df`` with its per-batch row count registered as the observed metric ``name``."""
        return df.observe(name, count("*"))

    def wait_for_end(self) -> None:
        """Wait for the last batch's metrics to be written after the query terminates."""
        self._ended.wait(_WAIT_SECONDS)

    def read(
        self, recompute_metrics: Callable[[list[str]], Mapping[str, int]]
    ) -> DataFrame:
        """Return ``batch_no`` and the metrics of every committed batch.

        ``recompute_metrics`` is called with the input files of each batch whose metrics are missing.
        """
        committed_batches = [
            int(name)
            for name in list_folder(self._spark, f"{self._progress}/commits")
            if name.isdigit()
        ]
        metric_files = set(list_folder(self._spark, self._folder))
        for batch_no in range(max(committed_batches, default=-1) + 1):
            if _file_name(batch_no) not in metric_files:
                self._store(
                    batch_no, recompute_metrics(self._files_of(batch_no)), "recounted"
                )
        schema = ", ".join(f"{name} BIGINT" for name in ("batch_no", *self._names))
        return (
            self._spark.read.json(self._folder, schema)
            if committed_batches
            else self._spark.createDataFrame([], schema)
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name and self._run_id is None:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id and progress.observedMetrics.keys() >= set(
            self._names
        ):
            self._store(
                progress.batchId,
                {name: progress.observedMetrics[name][0] for name in self._names},
                "observed",
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._spark.streams.removeListener(self)
            self._ended.set()

    def _store(self, batch_no: int, metrics: Mapping[str, int], origin: str) -> None:
        staging_path = f"{self._folder}/_{origin}"
        write_json(
            self._spark,
            staging_path,
            {"batch_no": batch_no, **metrics, "origin": origin},
        )
        publish(self._spark, staging_path, f"{self._folder}/{_file_name(batch_no)}")

    def _files_of(self, batch_no: int) -> list[str]:
        """Return the batch's input paths from the file source log, with glob characters escaped."""
        source_log = self._spark.read.json(
            f"{self._progress}/sources/0", "path STRING, batchId BIGINT"
        )
        input_paths = (
            source_log.filter(col("batchId") == batch_no).select("path").distinct()
        )
        return [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))
            for (path,) in input_paths.collect()
        ]


def _file_name(batch_no: int) -> str:
    return f"{batch_no:012d}.json"
