"""Streaming deduplication of out-of-order rows, backed by Spark's state store.

The row with the lowest ``seq`` is kept for each key, so a late row can supersede one that was already emitted. Three
chained queries handle this, each with a cost proportional to the batch size rather than to the stored data:

1. *offers*: reduces each batch to one candidate row per key, so that hot keys do not skew later stages;
2. *changes*: emits an insert when a candidate has its key's lowest ``seq`` so far, and retracts the superseded row;
3. *results*: applies the job's own logic to that changelog.
"""

from abc import abstractmethod
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, current_timestamp, sort_array, struct
from pyspark.sql.streaming import DataStreamWriter

from screenlens.operators.groups import keep_first
from screenlens.sources.stored_tables import Feed
from screenlens.streaming.job import StreamJob, read_parquet_stream


def first_row_changes(
    candidates: DataFrame, keys: list[str], order_column: str = "seq"
) -> DataFrame:
    """Return a changelog of each key's new first row (``change`` = 1) and the row it supersedes (``change`` = -1).

    Requires update output mode. The state holds each key's candidates, tagged with their batch timestamp. Spark reuses
    the original timestamp when it replays a batch, so a restart produces the same changes.
    """
    value_columns = [
        order_column,
        *(name for name in candidates.columns if name not in (*keys, order_column)),
    ]
    timestamped = candidates.withColumn("_stamp", current_timestamp())
    ranked = timestamped.groupBy(*keys).agg(
        sort_array(collect_list(struct(*value_columns, "_stamp"))).alias("_offers")
    )
    superseded_row_sql = "get(filter(_offers, offer -> offer._stamp != _now), 0)"
    return (
        ranked.withColumn("_now", current_timestamp())
        .filter("_offers[0]._stamp = _now")
        .selectExpr(
            *keys,
            f"stack(2, 1, _offers[0], -1, {superseded_row_sql}) AS (change, _row)",
        )
        .filter("_row IS NOT NULL")
        .select(
            *(name if name in keys else f"_row.{name}" for name in candidates.columns),
            "change",
        )
    )


class DeduplicatingStream(StreamJob):
    """Base class for streaming jobs that deduplicate on ``keys``, keeping the row with the lowest ``seq``."""

    keys: ClassVar[list[str]]
    row_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._offers = Feed(spark, f"{folder}/offers", self.row_schema)
        self._changes = Feed(
            spark, f"{folder}/changes", f"{self.row_schema}, change INT"
        )

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform an input batch into rows matching ``row_schema``."""

    @abstractmethod
    def results_writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the writer for the changelog of inserts and retractions. It must not depend on their order."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._offer)

    def later_writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        changes = first_row_changes(self._read(self._offers), self.keys)
        yield "changes", changes.writeStream.outputMode("update").foreachBatch(
            self._changes.add
        )
        yield "results", self.results_writer(self._read(self._changes))

    def _offer(self, batch_df: DataFrame, batch_no: int) -> None:
        self._offers.add(
            keep_first(self.prepare(batch_df), self.keys, ["seq"]), batch_no
        )

    def _read(self, feed: Feed) -> DataFrame:
        return read_parquet_stream(self.spark, feed.open(), feed.schema)
