"""Corpus table schemas, and helpers for reading the tables and processing their text in Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screenlens.llm.ragged import sizes_to_offsets, iter_chunk_ranges
from screenlens.llm.worker_memory import release_freed_memory
from screenlens.operators.partitions import rebalance_scan
from screenlens.sources.workspace import distribute_package

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in the column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding roughly ``max_bytes`` of ``column`` each. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start_row, end_row in iter_chunk_ranges(sizes_to_offsets(sizes), max_bytes):
            yield batch.slice(start_row, end_row - start_row)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
    spread_first: bool = True,
) -> DataFrame:
    """Apply ``batch_fn`` to batch slices of bounded size. It must return the columns of ``schema`` in order.

    ``spread_first`` rebalances a scan with few input splits across all cores. It is unnecessary after a shuffle.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(list(batch_fn(batch)), schema=arrow_schema)
            release_freed_memory()

    distribute_package(df.sparkSession)
    return (rebalance_scan(df) if spread_first else df).mapInArrow(
        process_partition, schema
    )
